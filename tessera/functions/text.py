"""Text helpers written as JVM-side Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def title_case(c: Column | str) -> Column:
    """Upper-case the first character of each space-separated word, lower-case the rest.

    Words are split on spaces only, and spaces are kept exactly. Case mapping
    is one character to one character: a character whose upper-case form is
    longer (such as 'ß') stays as it is, 'İ' lower-cases to 'i' and 'Σ' to 'σ',
    also at the end of a word.
    Hyphens and apostrophes do not start a word ("O'NEIL" gives "O'neil").
    Idempotent, and independent of the input's case. NULL gives NULL.
    """

    def word(w: Column) -> Column:
        first = F.substring(w, 1, 1)
        upper_first = F.when(F.length(F.upper(first)) == 1, F.upper(first)).otherwise(first)
        rest = F.lower(F.translate(F.substring(w, 2, 1 << 30), "İΣ", "iσ"))
        return F.concat(upper_first, rest)

    return F.array_join(F.transform(F.split(_col(c), " ", -1), word), " ")


def composite_key(*parts: Column | str, sep: str = "-") -> Column:
    """Parts joined by ``sep``; NULL if any part is NULL (unlike concat_ws)."""
    cols = [_col(p) for p in parts]
    pieces: list[Column] = []
    for i, c in enumerate(cols):
        if i:
            pieces.append(F.lit(sep))
        pieces.append(c)
    return F.concat(*pieces)


def split_terms(c: Column | str, sep: str = " ") -> Column:
    """Array of pieces of ``c`` split on a literal separator, with CR/LF removed,
    surrounding spaces trimmed and empty pieces dropped."""
    pattern = "".join("\\" + ch if not ch.isalnum() else ch for ch in sep)
    pieces = F.split(_col(c), pattern, -1)
    cleaned = F.transform(pieces, lambda p: F.trim(F.regexp_replace(p, "[\r\n]", "")))
    return F.filter(cleaned, lambda p: p != "")
