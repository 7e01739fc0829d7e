"""Operators on small tables built here: merge, history, keys, deletes, checks."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tessera.operators.asof import join_latest
from tessera.operators.checks import DataTest, fingerprint, orphans, repeated_values, run_tests
from tessera.operators.dedup import latest_by_key
from tessera.operators.history import snapshot
from tessera.operators.keys import StoredSequence, dense_keys, with_row_numbers
from tessera.operators.merge import KeyedTable, merge_frames, upsert
from tessera.operators.mutate import LengthViolation, check_lengths, delete_where, insert_rows
from tessera.operators.running import running_total
from tessera.operators.running_checks import RunningTests
from tessera.session import scratch_dir
from tessera.sources.delimited import DelimitedFormat, load_strict
from tessera.storage import AppendTable, TableStore


def rows(df, *cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=lambda r: tuple((x is None, x if x is not None else 0) for x in r))


def test_latest_by_key_null_lowest(spark):
    df = spark.createDataFrame([("a", None, 1), ("a", 5, 0), ("b", None, 2), ("b", None, 3), (None, 9, 9)], "k string, t int, v int")
    assert rows(latest_by_key(df, "k", ["t"]), "k", "t", "v") == [("a", 5, 0), ("b", None, 3)]
    assert len(rows(latest_by_key(df, "k", ["t"], keep_null_keys=True), "k")) == 3


def test_upsert_replaces_inserts_and_is_idempotent(spark):
    store = TableStore(spark, scratch_dir(spark, "t"))
    first = spark.createDataFrame([("1", "a"), ("2", "b")], "id string, v string")
    upsert(store, "t", first, "id")
    second = spark.createDataFrame([("2", "B"), ("3", "c")], "id string, v string")
    upsert(store, "t", second, "id")
    assert rows(store.read("t"), "id", "v") == [("1", "a"), ("2", "B"), ("3", "c")]
    upsert(store, "t", second, "id")
    assert rows(store.read("t"), "id", "v") == [("1", "a"), ("2", "B"), ("3", "c")]


def test_ordered_merge_does_not_depend_on_batch_order(spark):
    a = spark.createDataFrame([("1", 5), ("2", 1)], "id string, score int")
    b = spark.createDataFrame([("1", 3), ("2", 7), ("3", None)], "id string, score int")
    ab = merge_frames(merge_frames(None, a, "id", ["score"]), b, "id", ["score"])
    ba = merge_frames(merge_frames(None, b, "id", ["score"]), a, "id", ["score"])
    assert rows(ab, "id", "score") == rows(ba, "id", "score") == [("1", 5), ("2", 7), ("3", None)]


def test_null_keys_kept_once_across_reruns(spark):
    store = TableStore(spark, scratch_dir(spark, "t"))
    src = spark.createDataFrame([(None, "x"), (None, "x"), ("1", "a")], "id string, v string")
    upsert(store, "t", src, "id", keep_null_keys=True)
    upsert(store, "t", src, "id", keep_null_keys=True)
    assert store.read("t").count() == 3


def test_snapshot_newer_equal_older(spark):
    store = TableStore(spark, scratch_dir(spark, "h"))
    cols = ["id", "city", "updated_at"]
    t1, t2, t0 = dt.datetime(2020, 1, 1), dt.datetime(2021, 1, 1), dt.datetime(2019, 1, 1)
    snapshot(store, "h", spark.createDataFrame([("p", "A", t1)], "id string, city string, updated_at timestamp_ntz"), "id", "updated_at", cols)
    batch = spark.createDataFrame([("p", "B", t2), ("p", "Z", t1), ("p", "Y", t0)], "id string, city string, updated_at timestamp_ntz")
    snapshot(store, "h", batch, "id", "updated_at", cols)
    once = rows(store.read("h"), "id", "city", "valid_from", "valid_to", "is_current")
    assert once == [("p", "A", t1, t2, False), ("p", "B", t2, None, True)]
    snapshot(store, "h", batch, "id", "updated_at", cols)
    assert rows(store.read("h"), "id", "city", "valid_from", "valid_to", "is_current") == once


def test_row_numbers_do_not_depend_on_partitioning(spark):
    base = spark.range(0, 500).select(F.format_string("k%04d", (F.col("id") * 7919 % 500).cast("int")).alias("k"))
    expected = [(i + 1, f"k{i:04d}") for i in range(500)]
    for parts in (1, 3, 17):
        got = rows(dense_keys(base.repartition(parts), "n", "k"), "n", "k")
        assert got == expected
    numbered = with_row_numbers(base.repartition(5), "n", start=1, step=2)
    assert sorted(r[0] for r in numbered.select("n").collect()) == list(range(1, 1000, 2))


def test_sequence_continues_across_batches(spark):
    seq = StoredSequence(TableStore(spark, scratch_dir(spark, "s")), "s", start=1, step=2)
    a = seq.assign(spark.createDataFrame([("a",), ("b",), ("c",)], "k string"), "n", order_by=["k"])
    b = seq.assign(spark.createDataFrame([("d",), ("e",)], "k string"), "n", order_by=["k"])
    assert rows(a, "n", "k") == [(1, "a"), (3, "b"), (5, "c")]
    assert rows(b, "n", "k") == [(7, "d"), (9, "e")]


def test_delete_keeps_unknown(spark):
    df = spark.createDataFrame([("CLOSED", 1), ("CLOSED", None), (None, 1), ("closed", 1), ("CLOSED", 5)], "s string, d int")
    kept = delete_where(df, (F.col("s") == "CLOSED") & (F.col("d") < 3))
    assert rows(kept, "s", "d") == rows(spark.createDataFrame([("CLOSED", None), (None, 1), ("closed", 1), ("CLOSED", 5)], "s string, d int"), "s", "d")


def test_insert_rows_fills_unlisted_with_null(spark):
    df = spark.createDataFrame([("a", "A", "X", "Y")], "id string, name string, city string, state string")
    out = insert_rows(df, ["id", "name"], [("n1", "New"), ("n2", None)])
    assert out.columns == df.columns
    assert out.filter("id = 'n2'").first().asDict() == {"id": "n2", "name": None, "city": None, "state": None}


def test_length_check(spark):
    df = spark.createDataFrame([("ab",), ("éé",)], "s string")
    check_lengths(df, {"s": 2})
    try:
        check_lengths(df, {"s": 1})
        raise AssertionError("expected a violation")
    except LengthViolation:
        pass


def test_checks_and_fingerprint(spark):
    df = spark.createDataFrame([("a",), ("a",), (None,), ("b",)], "k string")
    assert rows(repeated_values(df, "k"), "k", "occurrences") == [("a", 2)]
    parent = spark.createDataFrame([("a",)], "k string")
    assert orphans(df, "k", parent, "k").count() == 1
    shuffled = df.repartition(3).orderBy(F.rand(7))
    assert fingerprint(df).first() == fingerprint(shuffled).first()
    # 'a|\N' style row text: the fingerprint is the sum of 60-bit MD5 prefixes.
    import hashlib

    expected = sum(int(hashlib.md5(v.encode()).hexdigest()[:15], 16) for v in ["a", "a", "\\N", "b"])
    assert int(fingerprint(df).first()["fingerprint"]) == expected


def test_scratch_dirs_are_unique(spark):
    assert scratch_dir(spark, "x") != scratch_dir(spark, "x")


def test_next_within_key_with_a_hot_key(spark):
    from tessera.operators.history import next_within_key

    hot = spark.range(0, 3000).select(F.lit("hot").alias("k"), (F.col("id") * 3).alias("t"))
    cold = spark.range(0, 200).select(F.format_string("c%d", (F.col("id") % 40).cast("int")).alias("k"), F.col("id").alias("t"))
    df = hot.unionByName(cold)
    got = rows(next_within_key(df, "k", "t", "nxt"), "k", "t", "nxt")
    data = sorted((r["k"], r["t"]) for r in df.collect())
    expected = []
    for i, (k, t) in enumerate(data):
        nxt = data[i + 1][1] if i + 1 < len(data) and data[i + 1][0] == k else None
        expected.append((k, t, nxt))
    assert got == rows(spark.createDataFrame(expected, "k string, t long, nxt long"), "k", "t", "nxt")


def test_replay_in_batches_equals_one_run(spark):
    from tessera.operators.history import replay_snapshots

    cols = ["id", "city", "updated_at"]
    d = dt.datetime
    data = [
        ("p", "A", d(2020, 1, 1, 8)), ("p", "B", d(2020, 1, 1, 9)), ("p", "C", d(2020, 1, 3)),
        ("q", "X", d(2020, 1, 3)), ("q", "X2", d(2020, 1, 3)), ("q", "Y", d(2020, 1, 2)), ("r", "Z", None),
    ]
    src = spark.createDataFrame(data, "id string, city string, updated_at timestamp_ntz")
    replayed = replay_snapshots(TableStore(spark, scratch_dir(spark, "r")), "h", src, "id", "updated_at", cols, F.to_date("updated_at"))
    one = snapshot(TableStore(spark, scratch_dir(spark, "o")), "h", src, "id", "updated_at", cols)
    keep = ("id", "valid_from", "valid_to", "is_current")
    assert rows(replayed, *keep) == rows(one, *keep)
    assert rows(one, "id", "valid_from", "valid_to") == [
        ("p", d(2020, 1, 1, 8), d(2020, 1, 1, 9)), ("p", d(2020, 1, 1, 9), d(2020, 1, 3)), ("p", d(2020, 1, 3), None),
        ("q", d(2020, 1, 2), d(2020, 1, 3)), ("q", d(2020, 1, 3), None),
    ]


def test_merge_writes_only_its_own_rows(spark):
    from tessera.operators.merge import KeyedTable

    table = KeyedTable(spark, scratch_dir(spark, "keyed"), "id", order_by=["v"])
    table.merge(spark.range(0, 400).select(F.col("id").cast("string").alias("id"), F.lit(1).alias("v")))
    change = spark.createDataFrame([("7", 2), ("8", 0), ("1000", 5)], "id string, v int")
    got = table.merge(change)
    assert got.count() == 401
    assert table.batches.read(only=[1]).count() == 3
    assert rows(got.filter("id IN ('7', '1000', '8')"), "id", "v") == [("1000", 5), ("7", 2), ("8", 1)]
    before = rows(got, "id", "v")
    table.compact()
    assert rows(table.read(), "id", "v") == before
    assert rows(table.merge(change), "id", "v") == before


def test_interrupted_merge_is_replayed(spark, tmp_path):
    from tessera.operators.merge import KeyedTable

    table = KeyedTable(spark, str(tmp_path), "id")
    first = spark.createDataFrame([("1", "a"), ("2", "b")], "id string, v string")
    second = spark.createDataFrame([("2", "B"), (None, "x")], "id string, v string")
    table.merge(first, keep_null_keys=True, batch_id=0)
    whole = rows(table.merge(second, keep_null_keys=True, batch_id=1), "id", "v")
    (tmp_path / "merged" / "batch=1" / "_SUCCESS").unlink()  # as if the write had stopped
    assert rows(table.read(), "id", "v") == [("1", "a"), ("2", "b")]
    assert rows(table.merge(second, keep_null_keys=True, batch_id=1), "id", "v") == whole


def test_merge_keeps_null_keys_once(spark):
    from tessera.operators.merge import KeyedTable

    table = KeyedTable(spark, scratch_dir(spark, "keyed"), "id")
    src = spark.createDataFrame([(None, "x"), (None, "x"), ("1", "a"), ("2", "b")], "id string, v string")
    table.merge(src, keep_null_keys=True)
    assert table.merge(src, keep_null_keys=True).count() == 4
    newer = spark.createDataFrame([("2", "B"), (None, "y")], "id string, v string")
    got = table.merge(newer, keep_null_keys=True)
    assert rows(got, "id", "v") == rows(spark.createDataFrame([(None, "x"), (None, "x"), (None, "y"), ("1", "a"), ("2", "B")], "id string, v string"), "id", "v")


def test_declared_write_keeps_old_table_on_violation(spark):
    from pyspark.sql import types as T

    from tessera.operators.mutate import write_declared

    store = TableStore(spark, scratch_dir(spark, "typed"))
    schema = T.StructType([T.StructField("state", T.StringType()), T.StructField("n", T.IntegerType())])
    write_declared(store, "t", spark.createDataFrame([("MA", 1)], "state string, n int"), schema, {"state": 2}, "first")
    try:
        write_declared(store, "t", spark.createDataFrame([("MAS", 2)], "state string, n int"), schema, {"state": 2}, "second")
        raise AssertionError("expected a violation")
    except LengthViolation:
        pass
    assert rows(store.read("t"), "state", "n") == [("MA", 1)]


def test_join_latest_over_many_pieces(spark):
    # Key "a" holds most rows on both sides and spans several range partitions.
    left = [("a", t, i) for i, t in enumerate([*range(0, 400), 7, 7])] + [("b", 3, -1), (None, 5, -2), ("c", None, -3), ("d", 9, -4)]
    right = [("a", t, f"v{t}") for t in range(5, 400, 97)] + [("a", 5, None), ("b", 3, "x"), ("b", 3, "y"), ("b", 4, "z"), (None, 1, "n"), ("c", None, "n")]
    found = join_latest(
        spark.createDataFrame(left, "k string, at int, i int"), spark.createDataFrame(right, "k string, since int, v string"), "k", "at", "since", "match"
    )

    def expected(k, at):
        fits = [(s, v or "") for key, s, v in right if key == k and None not in (k, at, s) and s <= at]
        return max(fits)[1] if fits else None

    assert sorted((r["i"], r["match"] and r["match"]["v"]) for r in found.collect()) == sorted((i, expected(k, at)) for k, at, i in left)


def test_strict_load_appends_only_its_rows(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path / "table"))
    schema = spark.createDataFrame([], "a int, b string").schema
    for name, text in (("one.csv", "a,b\n1,x\n"), ("two.csv", "a,b\n2,y\n"), ("bad.csv", "a,b\n3,z\nnot a number,z\n")):
        (tmp_path / name).write_text(text)
    load_strict(spark, table, str(tmp_path / "one.csv"), DelimitedFormat(), schema)
    first = sorted((tmp_path / "table" / "batch=0").iterdir())
    assert rows(load_strict(spark, table, str(tmp_path / "two.csv"), DelimitedFormat(), schema), "a", "b") == [(1, "x"), (2, "y")]
    assert sorted((tmp_path / "table" / "batch=0").iterdir()) == first
    with pytest.raises(Exception):
        load_strict(spark, table, str(tmp_path / "bad.csv"), DelimitedFormat(), schema)
    assert rows(table.read(schema), "a", "b") == [(1, "x"), (2, "y")]


def test_declared_tests_count_rows_of_shared_values(spark):
    child = spark.createDataFrame([(1, "p"), (1, "q"), (2, "q"), (None, "q"), (None, None)], "id int, parent string")
    parent = spark.createDataFrame([("p",), ("p",), (None,)], "id string")
    tests = [DataTest("l", "child", "id", "unique"), DataTest("l", "child", "id", "not_null"), DataTest("l", "child", "parent", "not_null")]
    tests.append(DataTest("l", "child", "parent", "relationships", "parent", "id"))
    found = run_tests({"child": child, "parent": parent}, tests)
    assert rows(found, "column_name", "test", "failures", "passed") == [
        ("id", "not_null", 2, False),
        ("id", "unique", 1, False),
        ("parent", "not_null", 1, False),
        ("parent", "relationships", 3, False),
    ]


def test_lookup_of_few_keys_passes_over_most_of_the_table(spark):
    table = KeyedTable(spark, scratch_dir(spark, "keyed"), "k", ["v"])
    assert table.lookup(spark.createDataFrame([("a",)], "k string")) is None
    n = 40_000
    table.merge(spark.range(n).select(F.sha1(F.col("id").cast("string")).alias("k"), F.lit(1).alias("v")).repartition(16))
    table.merge(spark.range(3).select(F.sha1(F.col("id").cast("string")).alias("k"), F.col("id").cast("int").alias("v")))
    wanted = spark.range(n - 5, n + 2).union(spark.range(3)).select(F.sha1(F.col("id").cast("string")).alias("k"))
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        found = table.lookup(wanted.limit(1))
        assert [r["v"] for r in found.collect()] == [1]
        scans = found._jdf.queryExecution().executedPlan().collectLeaves()
        read = sum(scans.apply(i).metrics().apply("numOutputRows").value() for i in range(scans.size()))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert read < n / 4
    assert sorted(r["v"] for r in table.lookup(wanted).collect()) == [1] * 7 + [2]
    assert table.lookup(spark.range(n).select(F.sha1(F.col("id").cast("string")).alias("k"))).count() == n
    assert sorted(r["v"] for r in table.lookup(wanted, before=1).collect()) == [1] * 8


def test_running_tests_equal_a_full_run(spark):
    rng = random.Random(1)
    tests = [DataTest("l", "child", "id", "unique"), DataTest("l", "child", "id", "not_null"), DataTest("l", "child", "parent", "relationships", "parent", "id")]
    running = RunningTests(spark, scratch_dir(spark, "running"), tests)
    whole = {"child": [], "parent": []}
    schemas = {"child": "id string, parent int", "parent": "id int"}
    assert sorted(map(tuple, running.results().collect())) == sorted((t.layer, t.model, t.column_name, t.test, 0, True) for t in tests)
    for batch in range(5):
        added = {"child": [(rng.choice([None, *map(str, range(60))]), rng.choice([None, *range(30)])) for _ in range(15)], "parent": [(rng.randrange(30),) for _ in range(4)]}
        if batch == 2:
            del added["child"]
        frames = {name: spark.createDataFrame(rows, schemas[name]) for name, rows in added.items()}
        running.add(frames, batch_id=batch)
        if batch == 3:
            running.add(frames, batch_id=batch)  # again, as after a stop
        for name, rows in added.items():
            whole[name] += rows
        full = run_tests({name: spark.createDataFrame(rows, schemas[name]) for name, rows in whole.items()}, tests)
        assert sorted(map(tuple, running.results().collect())) == sorted(map(tuple, full.collect()))


@pytest.mark.parametrize("partitions", ["1", "7"])
def test_running_totals_of_a_large_key(spark, partitions):
    rng = random.Random(2)
    data = [("hot", i, rng.randrange(-3, 4)) for i in range(2000)] + [(k, i, 1) for k in "ab" for i in range(3)]
    rng.shuffle(data)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    got = running_total(spark.createDataFrame(data, "k string, at int, v int"), ["k"], "at", "v", "total").collect()
    spark.conf.set("spark.sql.shuffle.partitions", before)
    sums = {}
    for k, at, v in sorted(data):
        sums[k, at] = sums.get((k, at - 1), 0) + v
    assert {(r["k"], r["at"]): r["total"] for r in got} == sums and len(got) == len(data)
