"""Language identification with a bit-sliced Bloom filter over character n-grams.

One filter holds the common n-grams of all languages: each slot is a bit mask
with one bit per language. Looking up an n-gram ANDs the masks at its slots and
so returns all languages that have it at once. A text's n-grams are counted per
language, the hits expected by chance are taken off, and the largest count wins.

Learning counts n-grams over a bounded sample of labelled texts per language.
Only n-grams above a minimum share are kept, which bounds the filter whatever
the corpus holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.arrays import mix
from tessera.llm.frames import read_through

UNDETERMINED = "und"
GRAM = 4
#: Labelled texts per language that are learned from, on average; more are not read closer.
SAMPLE_TEXTS = 2000
#: Least share of a language's n-grams that a kept one has, so at most 1 / MIN_SHARE are kept per language.
MIN_SHARE = 2e-5
SLOTS_PER_GRAM = 16
PROBES = 2
#: Characters that are worked on at once.
PIECE = 1 << 18


def _letters() -> np.ndarray:
    """For each code point, whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), dtype=bool, count=0x110000)


def grams(texts: list[str | None], letters: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all n-grams, the number of them per text, and whether each text has a letter.

    Texts are lower-cased, and runs of other characters than letters become one space.
    """
    return _hashed([f" {(t or '').lower()} " for t in texts], letters)


def _hashed(block: list[str], letters: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What ``grams`` returns, for texts in lower case that have their spaces at both ends."""
    codes = np.frombuffer("".join(block).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    text = np.repeat(np.arange(len(block)), [len(t) for t in block])
    is_letter = letters[codes]
    # A space stays if a letter or the end of its text precedes it.
    keep = is_letter | np.concatenate([[True], is_letter[:-1] | (text[1:] != text[:-1])])
    codes, text, is_letter = np.where(is_letter, codes, 32)[keep].astype(np.uint64), text[keep], is_letter[keep]
    lettered = np.bincount(text[is_letter], minlength=len(block)) > 0
    n = max(0, len(codes) - GRAM + 1)
    hashes = np.zeros(n, dtype=np.uint64)
    for k in range(GRAM):
        hashes |= codes[k : k + n] << np.uint64(16 * k)
        hashes ^= codes[k : k + n] >> np.uint64(16)
    whole = text[:n] == text[GRAM - 1 :] if n else np.zeros(0, dtype=bool)
    return mix(hashes[whole]), np.bincount(text[:n][whole], minlength=len(block)), lettered


def pieces(texts: list[str | None]) -> Iterator[tuple[list[int], list[str]]]:
    """All texts in blocks of about ``PIECE`` characters: the place of each piece's text in ``texts``, and the pieces."""
    owners, block, size = [], [], 0
    for i, at in ((i, at) for i, t in enumerate(texts) for at in range(0, len(t or "") or 1, PIECE)):
        piece = (texts[i] or "")[at : at + PIECE]
        if size and size + len(piece) > PIECE:
            yield owners, block
            owners, block, size = [], [], 0
        owners.append(i)
        block.append(piece)
        size += len(piece) + 1
    if block:
        yield owners, block


def grams_in_blocks(texts: list[str | None], letters: np.ndarray) -> Iterator[tuple[list[int], np.ndarray, np.ndarray, np.ndarray]]:
    """For each block of ``pieces``: the place of each piece's text, and what ``grams`` returns.

    N-grams across the edge of two pieces count with the second, so that a text
    has the same ones in pieces as whole.
    """
    owner, upto, end = None, 0, ""
    for owners, block in pieces(texts):
        spaced = [f" {t.lower()} " for t in block]
        # Only the first piece of a block can go on with a text, and only the last can break off.
        if owners[0] == owner:
            spaced[0] = end + spaced[0][1:]
        upto = len(block[-1]) + (upto if owners[-1] == owner else 0)
        owner = owners[-1]
        if upto < len(texts[owner] or ""):
            spaced[-1] = spaced[-1][:-1]
            end = _end(spaced[-1])
        yield owners, *_hashed(spaced, letters)


def _end(text: str) -> str:
    """The last ``GRAM - 1`` characters of a text, each run of other characters than letters as one space."""
    end = ""
    for c in reversed(text):
        if c.isalpha() or end[:1] != " ":
            end = (c if c.isalpha() else " ") + end
        if len(end) == GRAM - 1:
            break
    return end


@dataclass(frozen=True)
class LanguageFilter:
    """Masks of the languages per slot, and each language's chance of a false hit."""

    languages: list[str]
    masks: np.ndarray  # slots x words of 64 languages
    false_hits: np.ndarray

    @staticmethod
    def build(known: dict[str, np.ndarray]) -> LanguageFilter:
        languages = sorted(known)
        largest = max((len(g) for g in known.values()), default=1)
        slots = 1 << int(SLOTS_PER_GRAM * max(largest, 1) - 1).bit_length()
        masks = np.zeros((slots, (len(languages) + 63) // 64 or 1), dtype=np.uint64)
        for i, language in enumerate(languages):
            for at in _slots(known[language], slots):
                masks[at, i // 64] |= np.uint64(1 << (i % 64))
        filled = [((masks[:, i // 64] >> np.uint64(i % 64)) & np.uint64(1)).mean() for i in range(len(languages))]
        return LanguageFilter(languages, masks, np.array(filled) ** PROBES)

    def decide(self, texts: list[str | None], letters: np.ndarray) -> tuple[list[str], list[float]]:
        """The language of each text, and the share of its n-grams that the language has."""
        if not self.languages:
            return [UNDETERMINED] * len(texts), [0.0] * len(texts)
        hits = np.zeros((len(texts), len(self.languages)))
        total = np.zeros(len(texts), dtype=np.int64)
        lettered = np.zeros(len(texts), dtype=bool)
        for owners, hashes, counts, has_letter in grams_in_blocks(texts, letters):
            first_slots, *more = _slots(hashes, len(self.masks))
            found = self.masks[first_slots]
            for at in more:
                found &= self.masks[at]
            ends = np.cumsum(counts)
            for i in range(len(self.languages)):
                bit = (found[:, i // 64] >> np.uint64(i % 64)) & np.uint64(1)
                upto = np.concatenate([[0], np.cumsum(bit.astype(np.int64))])
                np.add.at(hits[:, i], owners, upto[ends] - upto[ends - counts])
            np.add.at(total, owners, counts)
            np.logical_or.at(lettered, owners, has_letter)
        true = (hits - total[:, None] * self.false_hits) / (1 - np.minimum(self.false_hits, 0.99))
        best = true.argmax(axis=1)
        share = np.clip(true[np.arange(len(best)), best] / np.maximum(total, 1), 0, 1)
        named = [self.languages[b] if ok else UNDETERMINED for b, ok in zip(best, lettered)]
        return named, np.where(lettered, share, 0.0).tolist()


def _slots(hashes: np.ndarray, slots: int) -> list[np.ndarray]:
    """``PROBES`` slots of each hash, from bits of their own."""
    width = np.uint64(64 // PROBES)
    return [((hashes >> (width * np.uint64(p))) & np.uint64(slots - 1)).astype(np.int64) for p in range(PROBES)]


def learn_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", sample_texts: int = SAMPLE_TEXTS) -> LanguageFilter:
    """Learn from the texts of ``labelled`` that have a language.

    About ``sample_texts`` different texts per language are read, chosen by a
    hash of the text, so that a run on the same rows learns the same. Copies of
    a text count once, however many there are. Rows with a null text or
    language are passed over; without any, no language is known.
    """
    rows = labelled.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).dropna()
    sizes = rows.groupBy("lang").agg(F.approx_count_distinct("text").alias("texts")).collect()  # one row per language
    per_language = {r["lang"]: max(r["texts"], 1) for r in sizes}
    if not per_language:
        return LanguageFilter.build({})
    shares = F.create_map(*[F.lit(x) for lang, n in per_language.items() for x in (lang, min(1.0, sample_texts / n))])
    chance = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    sample = rows.filter(chance < shares[F.col("lang")]).dropDuplicates()

    def count(batches):
        letters = _letters()
        for batch in read_through(batches):
            table = pa.Table.from_batches([batch]).to_pandas()
            for lang, texts in table.groupby("lang")["text"]:
                for _, hashes, *_ in grams_in_blocks(texts.tolist(), letters):
                    found, times = np.unique(hashes, return_counts=True)
                    yield pa.RecordBatch.from_pydict({"lang": [lang] * len(found), "gram": found.view(np.int64), "n": times})

    counted = sample.mapInArrow(count, "lang string, gram bigint, n bigint").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    totals = counted.groupBy("lang").agg(F.sum("n").alias("total"))
    common = counted.join(F.broadcast(totals), "lang").filter(F.col("n") >= F.greatest(F.lit(2), F.col("total") * MIN_SHARE))
    # At most 1 / MIN_SHARE n-grams per language reach the driver.
    table = common.select("lang", "gram").toPandas()
    return LanguageFilter.build({lang: table.loc[table["lang"] == lang, "gram"].to_numpy().view(np.uint64) for lang in per_language})


def identify(known: LanguageFilter, text: Column, spark) -> Column:
    """Struct of ``lang`` and ``score`` (0 to 1); ``und`` and 0 for a null text or one without letters."""
    shared = spark.sparkContext.broadcast(known)  # bounded by languages / MIN_SHARE

    @F.pandas_udf("struct<lang:string,score:double>")
    def decide(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        letters = _letters()
        for texts in read_through(batches):
            named, scores = shared.value.decide(texts.tolist(), letters)
            yield pd.DataFrame({"lang": named, "score": scores})

    return decide.asNondeterministic()(text)
