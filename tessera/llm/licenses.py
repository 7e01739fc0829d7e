"""License statements in texts, found by an exact set-similarity join with templates.

A template is a license sentence; it stands in a text where one block of the
text holds at least a given share of the template's different words
(containment). A template of n words is sought in blocks of 2n words that start
at every n-th word, so each passage of n words lies whole in one of them.

Words are ordered by how often all texts use them, rarest first. A block that
holds the needed share of a template must hold one of the template's first few
words in that order (prefix filter), have enough words that templates use at
all (length filter), and have enough of them left from the first shared one on
(positional filter). What passes is counted exactly, so nothing is missed.

Phrases are sought as well: their words have to stand one after another.

Everything is column expressions on one row per text: beside the word counts,
which have one row per template word, nothing is shuffled.
"""

from __future__ import annotations

import math
import re
from collections.abc import Mapping, Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What stands between words: ASCII characters other than digits and small letters.
BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
CONTAINMENT = 0.8

#: Statements by which licenses are given, with their labels.
TEMPLATES = {
    "mit": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
        " documentation files, to deal in the Software without restriction",
    ],
    "apache-2": [
        "Licensed under the Apache License, Version 2.0; you may not use this file except in compliance with the License",
    ],
    "bsd": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that"
        " the following conditions are met",
    ],
    "gpl": [
        "This work is licensed under the GNU General Public License, version 3",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General"
        " Public License as published by the Free Software Foundation",
    ],
    "mpl-2": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
    "cc": ["This work is licensed under a Creative Commons Attribution International License"],
}


def split_words(text: str) -> list[str]:
    """The words of a template or phrase, as :func:`words_of` finds them in a column."""
    return [w for w in re.split(BETWEEN, text.translate(str.maketrans(ascii_uppercase, ascii_lowercase))) if w]


def words_of(text: Column) -> Column:
    """The words of a text, with A-Z in lower case; a null text has none."""
    lowered = F.translate(F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase)
    return F.array_remove(F.split(lowered, BETWEEN), "")


def rarest_first(texts: DataFrame, text_col: str, vocabulary: Sequence[str]) -> list[str]:
    """``vocabulary`` ordered by how often all texts use each word, ties by the word itself.

    The order only decides how soon a block is given up, so the quicker way to lower case will do here.
    """
    used = texts.select(F.explode(F.split(F.lower(text_col), BETWEEN)).alias("word")).filter(F.col("word").isin(*vocabulary))
    counts = {r["word"]: r["n"] for r in used.groupBy("word").agg(F.count("*").alias("n")).collect()}  # one row per word of the vocabulary at most
    return sorted(vocabulary, key=lambda w: (counts.get(w, 0), w))


def _ints(values: Sequence[int]) -> Column:
    return F.array(*[F.lit(v) for v in values])


def _template_blocks(ranks: Column, rare: Column, label: str, length: int, template: list[int], containment: float) -> Column:
    """The blocks that hold enough of one template, given as the ranks of its words."""
    need = math.ceil(containment * len(template) - 1e-9)
    prefix = template[: len(template) - need + 1]
    near = F.filter(rare, lambda i: F.get(ranks, i).isin(*prefix))
    starts = F.array_distinct(
        F.flatten(F.transform(near, lambda i: F.array(F.greatest(F.floor(i / length) - 1, F.lit(0)) * length, F.floor(i / length) * length)))
    )

    def block(start: Column) -> Column:
        held = F.filter(F.slice(ranks, start.cast("int") + 1, 2 * length), lambda r: r > 0)
        return F.struct(start.cast("bigint").alias("start"), F.array_sort(F.array_distinct(held)).alias("held"))

    def enough(b: Column) -> Column:
        first = F.array_min(F.array_intersect(b["held"], _ints(prefix)))
        left_of_template = len(template) + 1 - F.array_position(_ints(template), first)
        left_of_block = F.size(b["held"]) + 1 - F.array_position(b["held"], first)
        long_enough = F.size(b["held"]) >= need
        return long_enough & (F.least(left_of_template, left_of_block) >= need) & (F.size(F.array_intersect(b["held"], _ints(template))) >= need)

    def found(b: Column) -> Column:
        return F.struct(
            F.lit(label).alias("label"),
            b["start"].alias("start"),
            F.least(b["start"] + 2 * length, F.size(ranks).cast("bigint")).alias("end"),
            (F.size(F.array_intersect(b["held"], _ints(template))) / len(template)).alias("containment"),
        )

    return F.transform(F.filter(F.transform(starts, block), enough), found)


def _phrase_places(ranks: Column, rare: Column, label: str, phrase: list[int]) -> Column:
    """Where the words of a phrase stand one after another."""
    sought = min(phrase)
    at = phrase.index(sought)

    def stands(i: Column) -> Column:
        inside = (i >= at) & (i - at + len(phrase) <= F.size(ranks))
        return (F.get(ranks, i) == sought) & F.when(inside, F.slice(ranks, F.greatest(i - at, F.lit(0)) + 1, len(phrase)) == _ints(phrase)).otherwise(False)

    return F.transform(F.filter(rare, stands), lambda i: F.struct(F.lit(label).alias("label"), (i - at).cast("bigint").alias("start")))


def find_licenses(
    texts: DataFrame,
    phrases: Mapping[str, str],
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    containment: float = CONTAINMENT,
    text_col: str = "text",
    result_col: str = "license",
) -> DataFrame:
    """``texts`` with a struct ``result_col``: ``n_words``, ``phrases`` and ``blocks``.

    ``phrases`` maps a phrase to its label and ``templates`` a label to its
    templates; one without words is never found. The result's ``phrases`` has
    the label and first word (from 0) of each place of a phrase, its ``blocks``
    the label, first word, end and containment of each block that holds at
    least ``containment`` of a template.

    Null and empty texts have no words and nothing in them. Texts may be of any
    length, repeated rows each get their result, and other columns stay as they
    are, but for one named like the result, which is replaced.
    """
    said = [(label, split_words(p)) for p, label in phrases.items() if split_words(p)]
    known = [(label, split_words(t)) for label, group in templates.items() for t in group if split_words(t)]
    vocabulary = sorted({w for _, words in said + known for w in words})
    nothing = "struct<n_words:bigint,phrases:array<struct<label:string,start:bigint>>,blocks:array<struct<label:string,start:bigint,end:bigint,containment:double>>>"
    if not vocabulary:
        none = F.struct(F.size(words_of(F.col(text_col))).cast("bigint"), F.array(), F.array())
        return texts.withColumn(result_col, none.cast(nothing))
    ordered = rarest_first(texts, text_col, vocabulary)
    rank = {w: i for i, w in enumerate(ordered, 1)}
    said = [(label, [rank[w] for w in words]) for label, words in said]
    sets = [(label, len(words), sorted({rank[w] for w in words})) for label, words in known]
    # The words by which places are found: the rarest of each phrase, and the prefix of each template.
    guides = {min(p) for _, p in said} | {r for _, _, t in sets for r in t[: len(t) - math.ceil(containment * len(t) - 1e-9) + 1]}

    def rank_of(word: Column) -> Column:
        return F.when(word.isin(*ordered), F.array_position(F.array(*[F.lit(w) for w in ordered]), word)).otherwise(0).cast("int")

    def look(words: Column) -> Column:
        """Everything about one text; each step is bound to a name by a fold, so that it is computed once."""
        has_guide = F.arrays_overlap(words, F.array(*[F.lit(ordered[g - 1]) for g in sorted(guides)]))
        ranks = F.when(has_guide, F.transform(words, rank_of)).otherwise(F.array().cast("array<int>"))
        return _let(ranks, lambda r: _let(F.filter(F.transform(r, lambda x, i: F.when(x.isin(*guides), i)), lambda i: i.isNotNull()), lambda rare: F.struct(
            F.size(words).cast("bigint").alias("n_words"),
            F.concat(F.array().cast("array<struct<label:string,start:bigint>>"), *[_phrase_places(r, rare, label, p) for label, p in said]).alias("phrases"),
            F.concat(
                F.array().cast("array<struct<label:string,start:bigint,end:bigint,containment:double>>"),
                *[_template_blocks(r, rare, label, length, t, containment) for label, length, t in sets],
            ).alias("blocks"),
        )))

    return texts.withColumn(result_col, _let(words_of(F.col(text_col)), look).cast(nothing))


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))
