"""Hard negatives: vectors of other labels that are nearly as close to an anchor as its positives.

Vectors are compared by the inner product of their components in whole
numbers. Most pairs never get that far: each vector is also stored as a one-bit
code, the signs of its components after a random rotation into a space of more
dimensions, with how well the code lines up with the vector. From the number of
bits that the code shares with the bit planes of a rotated anchor follows an
estimate of their product, and from the Cauchy-Schwarz inequality how far off it
can be at most. Pairs whose whole interval misses what is sought are dropped,
the rest is scored exactly, so results do not depend on the codes.

Rows and anchors are dealt into parts of bounded size, and each pair of parts is
one task's work. Only the best few rows of each part leave it.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.frames import read_through
from tessera.session import scratch_dir

#: Whole steps of one unit of a component.
STEPS = 256
#: Bits of a code for each component, and bit planes of a rotated anchor.
BITS, PLANES = 4, 6
#: Rows and anchors that meet in one task, and anchors that are compared at once.
ROWS, ANCHORS, AT_ONCE = 8192, 4096, 64

CODED = "id bigint, label int, vector binary, code binary, alignment double, spread double, length2 double"


def rotation(size: int) -> np.ndarray:
    """Random orthonormal rows that take vectors of ``size`` components to whole 64-bit words."""
    bits = -(-size * BITS // 64) * 64
    return np.linalg.qr(np.random.default_rng(11).standard_normal((bits, bits)))[0][:size]


def encode(vectors: DataFrame, size: int) -> DataFrame:
    """One-bit codes of the rows (id, label, vector of doubles); shorter vectors count as filled up with zeros.

    ``alignment`` is the product of the vector with its code taken back to its
    own space, ``spread`` the squared length of the latter, ``length2`` that of
    the vector.
    """
    turn = rotation(size)

    def code(batches):
        for batch in read_through(batches):
            lengths = batch.column(2).value_lengths().to_numpy()
            whole = np.zeros((batch.num_rows, size))
            whole[np.arange(size) < lengths[:, None]] = np.floor(STEPS * batch.column(2).flatten().to_numpy())
            signs = whole @ turn > 0
            back = (2.0 * signs - 1) @ turn.T / np.sqrt(turn.shape[1])
            columns = [
                batch.column(0),
                batch.column(1),
                pa.array([row.tobytes() for row in whole.astype("<i8")], pa.binary()),
                pa.array([row.tobytes() for row in np.packbits(signs, axis=1, bitorder="little")], pa.binary()),
                pa.array((whole * back).sum(axis=1)),
                pa.array((back * back).sum(axis=1)),
                pa.array((whole * whole).sum(axis=1)),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "label", "vector", "code", "alignment", "spread", "length2"])

    return vectors.mapInArrow(code, CODED)


class Part:
    """The rows of one task, as arrays."""

    def __init__(self, rows: pa.Table):
        self.rows = rows
        self.ids, self.labels = (rows.column(c).to_numpy() for c in ("id", "label"))
        self.vectors = self._matrix("vector", np.int64)
        self.alignment, self.spread, self.length2 = (rows.column(c).to_numpy() for c in ("alignment", "spread", "length2"))

    def _matrix(self, name: str, kind) -> np.ndarray:
        return np.frombuffer(b"".join(self.rows.column(name).to_pylist()), dtype=kind).reshape(self.rows.num_rows, -1)

    def intervals(self, anchors: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest possible product of each anchor with each row."""
        codes, turned = self._matrix("code", np.uint64), anchors @ turn
        low = turned.min(axis=1, keepdims=True)
        step = np.maximum((turned.max(axis=1, keepdims=True) - low) / (2**PLANES - 1), 1e-12)
        grades = np.rint((turned - low) / step).astype(np.int64)
        rounded, root = low + step * grades, np.sqrt(turn.shape[1])
        shared = np.zeros((len(anchors), len(codes)))
        for p in range(PLANES):
            plane = np.packbits(grades >> p & 1, axis=1, bitorder="little").view(np.uint64)
            for w in range(codes.shape[1]):
                shared += np.bitwise_count(plane[:, w, None] & codes[None, :, w]) * float(1 << p)
        ones = np.bitwise_count(codes).sum(axis=1, dtype=np.float64)
        # The anchor's product with a row's code, and how much its rounding can change that.
        along = (2 * (low * ones + step * shared) - rounded.sum(axis=1, keepdims=True)) / root
        off = np.abs(turned - rounded).sum(axis=1, keepdims=True) / root
        scale = self.alignment / self.spread
        rest = np.sqrt(np.maximum(self.length2 - self.alignment * scale, 0))
        length2 = (anchors * anchors).sum(axis=1, keepdims=True)
        across = np.sqrt(np.maximum(length2 - np.maximum(np.abs(along) - off, 0) ** 2 / self.spread, 0))
        error = np.abs(scale) * off + rest * across + 1 + 1e-9 * np.sqrt(length2 * self.length2)
        return scale * along - error, scale * along + error


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, ties by id."""
    return np.lexsort((ids, -scores))[:k]


def _nearest(rows: Part, anchors: pa.Table, turn: np.ndarray, k: int):
    """(anchor, row, score): for each anchor the k nearest other rows of its label."""
    sought = Part(anchors)
    for first in range(0, len(sought.ids), AT_ONCE):
        low, high = rows.intervals(sought.vectors[first : first + AT_ONCE].astype(np.float64), turn)
        for i in range(len(low)):
            a = first + i
            same = np.flatnonzero((rows.labels == sought.labels[a]) & (rows.ids != sought.ids[a]))
            if len(same) > k:  # the k-th best score is at least the k-th greatest lower bound
                same = same[high[i, same] >= np.partition(low[i, same], -k)[-k]]
            scores = rows.vectors[same] @ sought.vectors[a]
            top = _best(scores, rows.ids[same], k)
            yield sought.ids[a], None, rows.ids[same][top], scores[top]


def _negatives(rows: Part, anchors: pa.Table, turn: np.ndarray, k: int, window: tuple[int, int]):
    """(anchor, positive, row, score): for each positive the k nearest rows of other labels within the window."""
    sought, positives = Part(anchors), anchors.column("positives").to_pylist()
    for first in range(0, len(sought.ids), AT_ONCE):
        low, high = rows.intervals(sought.vectors[first : first + AT_ONCE].astype(np.float64), turn)
        for i in range(len(low)):
            a = first + i
            limits = np.array([[-(-window[0] * p["score"] // 100), window[1] * p["score"] // 100] for p in positives[a]])
            other = np.flatnonzero((rows.labels != sought.labels[a]) & (high[i] >= limits[:, 0].min()) & (low[i] <= limits[:, 1].max()))
            scores = rows.vectors[other] @ sought.vectors[a]
            for positive, (least, most) in zip(positives[a], limits):
                fits = np.flatnonzero((scores >= least) & (scores <= most))
                top = fits[_best(scores[fits], rows.ids[other][fits], k)]
                yield sought.ids[a], positive, rows.ids[other][top], scores[top]


def _meet(rows: DataFrame, anchors: DataFrame, size: int, parts: tuple[int, int], search: Callable) -> DataFrame:
    """What ``search`` finds for every part of the anchors in every part of the rows."""
    turn = rotation(size)

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        found = list(search(Part(left), right, turn)) if left.num_rows and right.num_rows else []
        sizes = [len(ids) for _, _, ids, _ in found]
        columns = [
            np.repeat(np.array([a for a, *_ in found], np.int64), sizes),
            np.repeat(np.array([p["id"] if p else 0 for _, p, _, _ in found], np.int64), sizes),
            np.repeat(np.array([p["score"] if p else 0 for _, p, _, _ in found], np.int64), sizes),
            np.concatenate([np.empty(0, np.int64), *(ids for *_, ids, _ in found)]),
            np.concatenate([np.empty(0, np.int64), *(scores for *_, scores in found)]),
        ]
        return pa.table(columns, names=["anchor", "positive", "positive_score", "id", "score"])

    row_part, anchor_part = (F.pmod(F.xxhash64("id"), F.lit(n)) for n in parts)
    left = rows.select("*", row_part.alias("r"), F.explode(F.sequence(F.lit(0), F.lit(parts[1] - 1))).alias("a"))
    right = anchors.select("*", anchor_part.alias("a"), F.explode(F.sequence(F.lit(0), F.lit(parts[0] - 1))).alias("r"))
    left, right = (df.withColumns({c: F.col(c).cast("bigint") for c in "ra"}) for df in (left, right))
    schema = "anchor bigint, positive bigint, positive_score bigint, id bigint, score bigint"
    return left.groupBy("r", "a").cogroup(right.groupBy("r", "a")).applyInArrow(compare, schema)


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: str,
    positives: int = 5,
    negatives: int = 3,
    window: tuple[int, int] = (50, 95),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """For each anchor and each of its nearest rows of the same label, the nearest rows of other labels within a window.

    The window bounds the score of a negative in hundredths of the positive's.
    Columns: ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``,
    ``positive_score``, ``negative_score``. ``is_anchor`` is a condition on the
    columns of ``vectors``. Equal scores are ordered by id.

    Rows without an id, label or vector, and those with a null or non-finite
    component, take no part. Of vectors that differ in length, shorter ones
    count as filled up with zeros. Components are rounded down to 1/256 and have
    to stay below a million. Of rows with equal ids, each is a row of its own,
    but none is compared with another of its id. An anchor whose label no other
    row has, or without rows in the window, has no rows in the result.
    """
    spark = vectors.sparkSession
    items = F.col(vector_col).cast("array<double>")
    usable = F.forall(items, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = vectors.select(
        F.col(id_col).cast("bigint").alias("id"),
        F.col(label_col).cast("int").alias("label"),
        items.alias("items"),
        F.coalesce(F.expr(is_anchor), F.lit(False)).alias("is_anchor"),
        usable.alias("usable"),
    ).filter("id IS NOT NULL AND label IS NOT NULL AND usable")
    size, n_rows, n_anchors = rows.agg(F.max(F.size("items")), F.count("*"), F.count_if("is_anchor")).first()
    folder, size = scratch_dir(spark, "hard-negatives"), max(size or 0, 1)
    for name, some in (("rows", rows), ("anchors", rows.filter("is_anchor"))):
        encode(some.select("id", "label", "items"), size).write.parquet(f"{folder}/{name}")
    coded, anchors = (spark.read.parquet(f"{folder}/{name}") for name in ("rows", "anchors"))
    # Small tables are dealt to as many tasks as others.
    least = int(spark.conf.get("spark.sql.shuffle.partitions"))
    parts = max(-(-n_rows // ROWS), least), max(-(-n_anchors // ANCHORS), 1)

    best = Window.partitionBy("anchor").orderBy(F.desc("score"), "id")
    near = _meet(coded, anchors, size, parts, lambda *found: _nearest(*found, positives))
    near = near.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= positives)
    near = near.groupBy("anchor").agg(F.collect_list(F.struct("id", "score")).alias("positives"))  # at most ``positives`` each
    near.write.parquet(f"{folder}/positives")
    near = spark.read.parquet(f"{folder}/positives")

    best = Window.partitionBy("anchor", "positive").orderBy(F.desc("score"), "id")
    hard = _meet(coded, anchors.join(near, F.col("id") == F.col("anchor")).drop("anchor"), size, parts, lambda *found: _negatives(*found, negatives, window))
    ranked = hard.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= negatives)
    return ranked.select(
        F.col("anchor").alias("anchor_id"),
        F.col("positive").alias("positive_id"),
        "rank",
        F.col("id").alias("negative_id"),
        "positive_score",
        F.col("score").alias("negative_score"),
    )
