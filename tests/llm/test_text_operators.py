"""Text operators against brute-force versions and round trips, on rows made up for the tests."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tessera.llm import (
    arrays,
    components,
    compression_quality,
    decontamination,
    html_text,
    language_id,
    packing,
    queries,
    sharding,
    simhash,
    url_filter,
    web_archive,
)

DOCS = "doc_id long, text string, lang string, leak string, fingerprint string, shard string"


def frame(spark, rows):
    return spark.createDataFrame([(i, t, None, "x", "y", "z") for i, t in rows], DOCS)


def sorted_rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: [(v is None, str(v)) for v in r])


# Benchmark passages


def leaks_by_hand(text, items, window=10):
    def split(t):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))

    words, hit, names = split(text), set(), set()
    for name, item in items:
        item = split(item)
        size = min(window, len(item))
        runs = {tuple(item[i : i + size]) for i in range(len(item) - size + 1)} if size else set()
        for i in range(len(words) - size + 1):
            if size and tuple(words[i : i + size]) in runs:
                hit.update(range(i, i + size))
                names.add(name)
    return len(words), hit, sorted(str(n) for n in names if n is not None)


@pytest.mark.parametrize("part_words", [200_000, 30])
def test_leaks(spark, part_words):
    rng = random.Random(3)

    def some(n):
        return " ".join(rng.choices(["a", "B", "c-d", "é", "9", "x,", "Foo"], k=n))

    items = [(i, some(rng.choice([2, 5, 9, 10, 14, 30]))) for i in range(25)] + [(100, None), (101, "--"), (3, "again an item of its own"), (None, "one without id")]
    rows = [(i, " ".join(some(rng.randint(0, 15)) if rng.random() < 0.6 else rng.choice(items)[1] or "" for _ in range(6))) for i in range(80)]
    rows += [(900, None), (901, ""), (901, ""), (None, items[5][1]), (902, "word " * 50_000 + items[9][1])]
    bench = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.find_leaks(frame(spark, rows), bench, part_words=part_words).select("doc_id", "text", "leak").collect()
    assert len(found) == len(rows)
    for row in found:
        n, hit, names = leaks_by_hand(row["text"], items)
        spans = {i for s in row["leak"]["spans"] for i in range(s["start"], s["end"])}
        assert (row["leak"]["n_words"], spans, row["leak"]["items"]) == (n, hit, names)


def test_tasks_build_the_automata(spark, monkeypatch):
    def build_here(*_):
        raise AssertionError("built on the driver")

    monkeypatch.setattr(decontamination.SuffixAutomaton, "__init__", build_here)  # tasks import the class anew
    items = [(i, " ".join(f"w{i}x{k}" for k in range(20))) for i in range(60)]
    bench = spark.createDataFrame(items, "item_id long, text string")
    assert 12 <= len(decontamination._automata(bench, "item_id", "text", 10, part_words=100)) <= 32
    found = decontamination.find_leaks(frame(spark, items), bench, part_words=100).select("doc_id", "leak.items").collect()
    assert {r["doc_id"]: r["items"] for r in found} == {i: [str(i)] for i, _ in items}


def test_leaks_are_cut(spark):
    item = "One two three, four five six seven eight nine ten eleven"
    rows = [(1, f"Before this. {item}! After it all comes more text of mine, and so it goes on"), (2, item), (3, None), (4, "clean,  text\n"), (5, "")]
    out = decontamination.remove_leaks(frame(spark, rows), spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert out.columns == DOCS.replace(" long", "").replace(" string", "").split(", ")
    assert {r["doc_id"]: r["text"] for r in out.collect()} == {
        1: "Before this. After it all comes more text of mine, and so it goes on", 3: None, 4: "clean,  text\n", 5: "",
    }
    none = spark.createDataFrame([], "item_id long, text string")
    assert decontamination.remove_leaks(frame(spark, rows), none).count() == 5
    assert decontamination.remove_leaks(frame(spark, []), none).count() == 0


def test_leaks_are_found_and_cut_by_one_python_step(spark):
    """Each further step would keep another Python process per task."""
    items = spark.createDataFrame([(1, "a b c")], "item_id long, text string")
    plan = decontamination.remove_leaks(frame(spark, [(1, "x a b c y z z z z z")]), items)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1


# Near duplicates


def fingerprint_by_hand(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), seed=42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups_by_hand(nodes, linked):
    group = {n: n for n in nodes}
    for a, b in combinations(nodes, 2):
        if linked(a, b):
            old, new = group[a], group[b]
            group = {n: new if g == old else g for n, g in group.items()}
    return group


def test_any_four_equal_bytes_share_a_list():
    assert all(any(set(p) <= set(four) for p in simhash.POSITIONS) for four in combinations(range(8), 4))
    assert len(simhash.POSITIONS) == 20


@pytest.mark.parametrize("block", [4096, 5])
def test_links_connect_all_close_fingerprints(spark, block):
    rng = random.Random(8)
    prints = {rng.getrandbits(64) for _ in range(120)} | {0, 2**64 - 1}
    for p in list(prints)[:40]:
        for _ in range(4):  # chains of close fingerprints
            for bit in rng.sample(range(64), rng.randint(1, 5)):
                p ^= 1 << bit
            prints.add(p)
    signed = {p - 2**64 if p >> 63 else p: p for p in prints}
    df = spark.createDataFrame([(s,) for s in signed], "fingerprint long")
    links = simhash.near_links(df, block=block).collect()
    assert all((signed[r["a"]] ^ signed[r["b"]]).bit_count() <= 4 for r in links)
    expected = groups_by_hand(list(signed), lambda a, b: (signed[a] ^ signed[b]).bit_count() <= 4)
    found = {r["node"]: r["component"] for r in components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    same = lambda g: {frozenset(n for n in signed if g.get(n, n) == g.get(m, m)) for m in signed}
    assert same(expected) == same(found)
    assert all(c == min(n for n in found if found[n] == c) for c in found.values())


def test_near_duplicate_groups(spark):
    rng = random.Random(1)
    words = [f"w{i}É" for i in range(3000)]
    long = rng.choices(words, k=2000)
    rows = [(i, " ".join(rng.choices(words, k=rng.randint(1, 60)))) for i in range(10, 60)]
    rows += [(5, " ".join(long)), (7, " ".join(long[:1000] + ["changed"] + long[1001:])), (70, rows[0][1].upper().replace("É", "É")), (71, rows[3][1])]
    rows += [(80, None), (81, ""), (82, " \n"), (82, " \n"), (None, rows[4][1])]
    got = simhash.near_duplicate_groups(frame(spark, rows)).collect()
    prints = {i: fingerprint_by_hand(t) for i, t in rows}
    assert sorted((str(r["doc_id"]), int(r["fingerprint"], 16)) for r in got) == sorted((str(i), prints[i]) for i, _ in rows)
    group = groups_by_hand(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4)
    for r in got:
        mates = [i for i in group if group[i] == group[r["doc_id"]] and i is not None]
        assert r["component_id"] == min(mates)
    kept = simhash.drop_near_duplicates(frame(spark, rows))
    assert kept.columns == frame(spark, []).columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted({r["component_id"] for r in got})
    assert simhash.near_duplicate_groups(frame(spark, [])).count() == 0


def test_each_text_of_a_repeated_id_is_judged(spark):
    rng = random.Random(2)
    one, two, three, four = (" ".join(rng.choices("abcdefghij", k=80)) for _ in range(4))
    rows = [(3, one), (5, one), (5, two), (5, two), (None, three), (None, three), (None, two), (9, four)]
    kept = simhash.drop_near_duplicates(frame(spark, rows)).select("doc_id", "text")
    assert sorted_rows(kept) == sorted([(3, one), (5, two), (None, three), (9, four)], key=lambda r: [(v is None, str(v)) for v in r])


# Compression


def test_compression_measures(spark):
    rng = random.Random(2)
    rows = [(i, rng.choice(["\n", " \n", "\n\n"]).join(" ".join(rng.choices(["a", "b", "ç%", "d#"], k=rng.randint(0, 6))) for _ in range(30))) for i in range(40)]
    rows += [(90, None), (91, ""), (None, " "), (91, ""), (92, "x" * 300_000)]
    got = {(r["doc_id"]): r for r in compression_quality.rate_compression(frame(spark, rows)).collect()}
    for i, text in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        times = Counter(runs)
        repeated = {k + j for k, r in enumerate(runs) if times[r] > 1 for j in range(3)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert tuple(got[i])[1:6] == expected
        assert got[i]["base_failed"] == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        assert not (got[i]["base_failed"] and got[i]["kept"])


def test_compression_bands():
    import zstandard

    compress = zstandard.ZstdCompressor(level=3).compress
    rng = random.Random(4)
    syllables = "the an re in on er st ed ly ble tion ou ha wh ti es".split()
    prose = " ".join("".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(900)).encode()
    verdict = lambda text: compression_quality.measure(text, compress)[-1]
    assert verdict(prose)
    noise = bytes(rng.randrange(33, 126) for _ in range(6000))
    assert not verdict(b" ".join(noise[i : i + 60] for i in range(0, 6000, 60)))
    line = " ".join(f"item{i}" for i in range(900)).encode()
    assert not verdict(line)


def test_long_texts_that_are_partly_encoded_are_rejected():
    import zstandard

    compress = zstandard.ZstdCompressor(level=3).compress
    rng = random.Random(5)
    # As in prose, few words are common and many are rare.
    words = ["".join(rng.choices("etaoinshrdlucmfwypvbgk", range(22, 0, -1), k=rng.randint(2, 9))) for _ in range(3000)]
    prose = lambda size: " ".join(rng.choices(words, [1 / (i + 5) for i in range(3000)], k=size // 3)).encode()[:size]
    verdict = lambda *parts: compression_quality.measure(b" ".join(parts), compress)[-1]
    for size in (20_000, 60_000, 200_000):
        assert verdict(prose(size))
        for junk in (6_000, 20_000):
            # Random bytes, made up for the test, as an embedded file would look.
            encoded = base64.b64encode(rng.randbytes(junk * 3 // 4))
            assert not verdict(prose(size), encoded)
            assert not verdict(encoded, prose(size))
            assert not verdict(prose(size // 2 + 1_000), encoded, prose(size // 2))
    contents = b"".join(b"Chapter %d %s %d\n" % (i, b"." * 60, 7 * i) for i in range(50))
    assert verdict(prose(100_000), contents, prose(100_000))


def test_prose_is_judged_alike_in_all_alphabets():
    import zstandard

    compress = zstandard.ZstdCompressor(level=3).compress
    rng = random.Random(6)
    words = ["".join(rng.choices("etaoinshrdlucmfwypvbgk", range(22, 0, -1), k=rng.randint(2, 9))) for _ in range(3000)]
    latin = "abcdefghijklmnopqrstuvwxyz"
    alphabets = {first: str.maketrans(latin, "".join(chr(ord(first) + i) for i in range(26))) for first in "\u03b1\u0430\u05d0\u0915\u0e01"}
    for size in (80, 400, 3000, 30_000):
        prose = " ".join(rng.choices(words, [1 / (i + 5) for i in range(3000)], k=size))
        # Random bytes, made up for the test, as an embedded file would look.
        encoded = base64.b64encode(rng.randbytes(6000)).decode()
        for alphabet in (str.maketrans({}), *alphabets.values()):
            text = prose.translate(alphabet)
            assert compression_quality.measure(text.encode(), compress)[-1]
            assert not compression_quality.measure(f"{text} {encoded}".encode(), compress)[-1]
            assert not compression_quality.measure(" ".join(f"{w} {i}" for i, w in enumerate(text.split()[:5] * 200)).encode(), compress)[-1]


# URLs


def test_url_rules(spark):
    rules = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"), ("org/fr/", "block")]
    urls = [
        "http://a.net/x", "http://a.net", "http://NET/?q", "https://w.Example.NET/en/1", "https://notexample.net/en/1", "http://example.com/de/1#x",
        "http://badexample.com/de/1", "http://x.org/fr/a?b", "http://spam.org/fr/a", "http://m.spam.org/de", "http://spam.org", "net/", None, "", "x://", "http://é.net/é",
        "http://" + "a." * 5000 + "net/" + "x" * 100_000, "http://a.net:80/", "http://a\nb.net/c\nd",
    ]
    rows = [(i, u, "h", "r") for i, u in enumerate(urls)] + [(1, urls[1], "h", "r")]
    pages = spark.createDataFrame(rows, "page_id long, url string, host string, rule string")
    got = url_filter.judge_urls(pages, rules, ["spam.org"]).collect()
    assert len(got) == len(rows)
    for r in got:
        url = urls[r["page_id"]] or ""
        rest = url.partition("://")[2] if "://" in url else ""
        host = re.match(r"[^/?#]*", rest)[0]
        path = re.match(r"[^?#]*", rest[len(host) :])[0]
        host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
        fits = [e for e, _ in rules if f".{host}".endswith("." + e.partition("/")[0]) and path.startswith("/" + e.partition("/")[2])]
        rule = max(fits, key=len, default=None)
        blocked = f".{host}".endswith(".spam.org")
        verdict = dict(reversed(rules))[rule] if rule else "block" if blocked else "allow"
        assert (r["host"], r["path"], r["rule"], r["verdict"]) == (host, path, rule, verdict), url[:80]
    assert {r["verdict"] for r in url_filter.judge_urls(pages, [], []).collect()} == {"allow"}
    assert url_filter.judge_urls(pages.limit(0), rules, []).count() == 0


def test_unwanted_hosts_of_all_pages_are_blocked(spark, tmp_path):
    # Made-up hosts.
    unwanted = ["www.spam-farm.example.com", "m.casino-win.example.com", "bestcasino24.example.com", "Free-Bets.example.com:80", "adult-x.example.com", "ads-track.example.com", "pills.example.com"]
    harmless = ["oil-spills.example.com", "roads.example.com", "essex.example.com", "alphabets.example.com", "casino@news.example.com", "example.com"]
    urls = [f"http://{h}/{path}" for h in unwanted + harmless for path in ("", "casino", "de/1")] + [None, "casino"]
    spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").write.parquet(f"{tmp_path}/pages.parquet")
    for r in queries.url_verdicts(spark, str(tmp_path)).collect():
        url = urls[r["page_id"]] or ""
        assert r["verdict"] == ("block" if url.endswith("/de/1") or any(f"//{h}/" in url for h in unwanted) else "allow"), url


# Languages


def test_languages_on_held_out_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    half = docs.filter("doc_id % 2 = 0")
    known = language_id.learn_languages(half, sample_texts=200)
    rest = docs.filter("doc_id % 2 = 1").withColumn("found", language_id.identify(known, docs["text"], spark))
    right, n = rest.selectExpr("count_if(found.lang = lang)", "count(*)").first()
    assert right >= 0.97 * n


def test_languages_of_odd_texts(spark):
    rows = [(1, "the cat and the dog " * 20, "en"), (2, "der Hund und die Katze " * 20, "de"), (3, None, "en"), (4, "x", None)]
    known = language_id.learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    texts = [None, "", "12 ,.", "the dog", "die Katze und", "日本", "THE CAT", "und der " * 100_000]
    letters = language_id._letters()
    named, scores = known.decide(texts, letters)
    assert named[:3] == ["und"] * 3 and named[3:5] == ["en", "de"] and named[5] in ("de", "en") and named[6:] == ["en", "de"]
    assert all(0 <= s <= 1 for s in scores)
    nothing = language_id.learn_languages(spark.createDataFrame([], "text string, lang string"))
    assert nothing.decide(["the", None], letters)[0] == ["und", "und"]


def test_long_texts_are_judged_in_pieces(monkeypatch):
    letters = language_id._letters()
    known = {lang: np.unique(language_id.grams([text], letters)[0]) for lang, text in (("en", "the cat and the dog"), ("de", "der Hund und die Katze"))}
    languages = language_id.LanguageFilter.build(known)
    texts = ["the cat and the dog " * 40, None, "der Hund und die Katze " * 3, "", "1" * 500 + "the dog"]
    whole = languages.decide(texts, letters)
    monkeypatch.setattr(language_id, "PIECE", 100)
    blocks = list(language_id.pieces(texts))
    assert max(sum(map(len, block)) for _, block in blocks) <= 100
    joined = [""] * len(texts)
    for owners, block in blocks:
        for i, piece in zip(owners, block):
            joined[i] += piece
    assert joined == [t or "" for t in texts]
    named, scores = languages.decide(texts, letters)
    assert named == whole[0] == ["en", "und", "de", "und", "en"]
    assert np.allclose(scores, whole[1], atol=0.1)


def test_pieces_have_the_ngrams_of_the_whole_text(monkeypatch):
    letters = language_id._letters()
    rng = random.Random(6)
    texts = ["".join(rng.choices("abÉ ,.1", k=n)) for n in (0, 3, 19, 20, 21, 22, 40, 41, 300, 7)] + ["ab" + "." * 70 + "cde", None, "." * 50, "x"]
    whole = [Counter(language_id.grams([t], letters)[0].tolist()) for t in texts]
    monkeypatch.setattr(language_id, "PIECE", 20)
    found = [Counter() for _ in texts]
    for owners, hashes, counts, _ in language_id.grams_in_blocks(texts, letters):
        for i, some in zip(owners, np.split(hashes, np.cumsum(counts)[:-1])):
            found[i].update(some.tolist())
    assert found == whole


def test_copies_of_a_text_are_learned_from_once(spark):
    rng = random.Random(3)
    words = {"aa": ["lorem", "ipsum", "dolor", "amet"], "bb": ["kvik", "brun", "rev", "hopper"]}
    rows = [(" ".join(rng.choices(w, k=30)), lang) for lang, w in words.items() for _ in range(60)]
    rows += [("copied text of one kind only", "aa")] * 5000
    known = language_id.learn_languages(spark.createDataFrame(rows, "text string, lang string"), sample_texts=40)
    assert known.decide(["ipsum dolor lorem", "rev hopper"], language_id._letters())[0] == ["aa", "bb"]


# Sharding


def jump_by_hand(key, shards):
    key, b, j = key % 2**64, -1, 0
    while j < shards:
        b = j
        key = (key * 2862933555777941757 + 1) % 2**64
        j = int((b + 1) * (2**31 / ((key >> 33) + 1)))
    return b


def test_shards(spark):
    rows = [(i * 977 - 5000, "é" * (i % 7)) for i in range(500)] + [(1, None), (1, None), (None, "x"), (2**63 - 1, "a" * 100_000), (-(2**63), "")]
    got = sharding.assign_shards(frame(spark, rows), 8).collect()
    texts = dict(rows)
    assert len(got) == len(rows)
    for r in got:
        text = (texts[r["doc_id"]] or "").encode()
        assert (r["size"], r["text_crc32"]) == (len(text) + 1, zlib.crc32(text))
        assert (r["shard"], r["grown_shard"]) == (jump_by_hand(r["doc_id"] or 0, 8), jump_by_hand(r["doc_id"] or 0, 9))
        assert r["grown_shard"] in (r["shard"], 8)
    for shard, n in Counter(r["shard"] for r in got).items():
        assert sorted(r["slot"] for r in got if r["shard"] == shard) == list(range(n))
    assert sharding.assign_shards(frame(spark, []), 8).count() == 0


def test_written_shards(spark, tmp_path):
    docs = frame(spark, [(i, str(i)) for i in range(50)])
    sharding.write_shards(docs, f"{tmp_path}/out", 4, shard_col="part")
    back = spark.read.parquet(f"{tmp_path}/out")
    assert sorted_rows(back.select(docs.columns)) == sorted_rows(docs)
    assert all(r["part"] == jump_by_hand(r["doc_id"], 4) for r in back.collect())


# Packing


@pytest.fixture(scope="session")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_packing_round_trip(spark, tokenizer_file, data_root):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file)
    some = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select("doc_id", "text").collect()
    rows = [tuple(r) for r in some] + [(9001, None), (9002, ""), (9003, "a\u00a0B\x1cc <|endoftext|> it's O'Neil'll\u2028x don't"), (None, "x"), (9004, "long text, " * 20_000), (9005, "ΟΔΟΣ İ e\u0301 \u0301a ﬁ")]
    out = packing.pack(frame(spark, rows), tokenizer_file, length=256, with_ids=True).collect()
    pieces, sequences = {}, {}
    for r in out:
        pieces.setdefault(r["doc_id"], []).append((r["start"], r["length"], r["ids"], r["doc_tokens"]))
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
        assert r["ids_crc32"] == zlib.crc32(np.array(r["ids"], dtype="<u4").tobytes())
    for doc_id, text in rows:
        expected = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        own = sorted(pieces[doc_id])
        assert [t for p in own for t in p[2]] == expected, text
        assert all(p[3] == len(expected) for p in own)
    full = 0
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        full += end == 256
    assert full == len(sequences) - 1 and sorted(sequences) == list(range(len(sequences)))
    assert packing.pack(frame(spark, []), tokenizer_file).count() == 0


def test_repeated_rows_are_packed_each(spark, tokenizer_file):
    out = packing.pack(frame(spark, [(1, "a b")] * 3), tokenizer_file).collect()
    assert sorted(r["offset"] for r in out) == [0, 3, 6]


def test_hilbert_neighbours_touch():
    grid = np.array([(x, y, z) for x in range(8) for y in range(8) for z in range(8)])
    key = packing.hilbert_key(grid, bits=3)
    assert sorted(key) == list(range(512))
    assert (np.abs(np.diff(grid[np.argsort(key)], axis=0)).sum(axis=1) == 1).all()


# Web archives


def test_archive_round_trip(spark, tmp_path):
    from datetime import datetime

    big = "<p>é\r\n\r\nWARC/1.1\r\n" * 100
    pages = [(1, "http://a.org/x", big), (2, "http://b.a.org/", big), (9, "http://a.org/x", big), (3, "http://c", "small"), (4, "http://c", "small"), (5, None, None), (6, "http://c/\r\nz", ""), (7, "http://c", "x" * 2_000_000), (9, "http://a.org/x", big)]
    df = spark.createDataFrame([(i, u, h, datetime(2024, 1, 1 + i % 3)) for i, u, h in pages], "page_id long, url string, html string, captured_at timestamp")
    web_archive.write_archives(df, f"{tmp_path}/w")
    got = web_archive.capture_index(spark, f"{tmp_path}/w").orderBy("range", "place").collect()
    html = {i: (h or "").encode() for i, _, h in pages}
    assert sorted(r["id"] for r in got) == sorted(i for i, *_ in pages)
    for r in got:
        assert (r["payload_bytes"], r["payload_digest"]) == (len(html[r["id"]]), hashlib.sha1(html[r["id"]]).hexdigest())
        assert (r["record_type"], r["refers_to"]) == (("revisit", 9) if r["id"] in (1, 2) else ("response", None))
    order = [(r["url_key"], r["captured_at"], r["id"]) for r in got]
    assert order == sorted(order)
    web_archive.write_archives(df.limit(0), f"{tmp_path}/none")
    assert web_archive.capture_index(spark, f"{tmp_path}/none").count() == 0


def test_merged_runs():
    rng = random.Random(6)
    for k in range(12):
        runs = [sorted(rng.choices(range(50), k=rng.randint(0, 20))) for _ in range(k)]
        assert list(web_archive.merge_runs(runs, key=lambda x: x)) == sorted(x for run in runs for x in run)


# HTML


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (None, None),
        ("", ""),
        ("plain &amp; simple", "plain & simple"),
        ("<title>t</title><style>p{}</style><p>One<p>Two <b>b</b>,<br>next", "One\n\nTwo b,\nnext"),
        ("<div>a</div>b<span> c </span> d", "a\nb c d"),
        ("<ul><li>a<li>b<ol start=3><li>c<li>d</ol><li hidden>no</ul>", "- a\n- b\n  3. c\n  4. d"),
        ("<table><tr><th>Name<th>N<tr><td>long one<td>1<tr><td colspan=2>x</table>", "Name      N\nlong one  1\nx"),
        ("<table><tr><th>A<th>B<th>C<tr><td rowspan=2>x<td>1<td>2<tr><td>3<td>4<tr><td>y<td>5<td>6</table>", "A  B  C\nx  1  2\n   3  4\ny  5  6"),
        ("<table><tbody><tr><td>a<td rowspan=0 colspan=2>b<td>c<tr><td>d<td>e<tbody><tr><td>f<td>g</table>", "a  b    c\nd       e\nf  g"),
        ("a<div style='color:red; Display : none'>no</div><!-- no --><script>if (a<b) '</p>'</script>b", "ab"),
        ("<pre>  x\n   y</pre>", "  x\n   y"),
        ("a <b", "a"),
        ("1 < 2 <3", "1 < 2 <3"),
        ("<head><title>x</title><p>shown</head> too", "shown too"),
        ("</p></table></li>x<li>y", "x\ny"),
        ("<div>" * 5000 + "deep", "deep"),
        ("<td>a<td>b", "ab"),
    ],
)
def test_visible_text(page, text):
    assert html_text.visible_text(page) == text


@pytest.mark.parametrize("depth", [5, 119, 120, 500])
def test_hidden_text_stays_hidden_at_any_depth(depth):
    inner = "<div hidden><div>x</div><p>secret</div><span>shown</span>"
    assert html_text.visible_text("<div>" * depth + inner + "</div>" * depth + "<p>end") == "shown\n\nend"


def test_text_of_tables_grows_with_the_page():
    wide = "<table><tr><td>" + "x" * 50_000 + "<td>a</tr>" + "<tr><td>b<td>c</tr>" * 1000 + "</table>"
    spans = "<table>" + "<tr><td colspan=1000>b<td>c</tr>" * 1000 + "<tr>" + "<td>y" * 1001 + "</table>"
    for page in (wide, spans):
        text = html_text.visible_text(page)
        assert len(text) < 10 * len(page) and text.count("b  c") == 1000
    assert html_text.visible_text("<table><tr><td>long cell<td>a<tr><td>b<td>c</table>") == "long cell  a\nb          c"


def test_pages_with_other_columns(spark):
    pages = spark.createDataFrame([(1, "<p>a", "t"), (1, "<p>a", "t"), (None, None, None)], "page_id long, html string, text string")
    assert sorted_rows(html_text.extract_text(pages)) == [(1, "a"), (1, "a"), (None, None)]
    assert html_text.extract_text(pages.limit(0)).count() == 0


# Words


def test_word_windows():
    texts = [b"a b  a b a b", None, b"", b"\xc3\xa9 a b", b"x" * 3_000_000]
    hashes, counts = arrays.word_hashes(texts)
    assert counts.tolist() == [6, 0, 0, 3, 1]
    assert hashes[0] == hashes[2] == hashes[7] and hashes[0] != hashes[1]
    found, starts = arrays.windows(hashes, counts, 2)
    assert starts.tolist() == [0, 1, 2, 3, 4, 6, 7] and found[0] == found[2] == found[6] != found[1]
