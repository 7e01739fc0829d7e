"""Streams of patients and encounters, and stored summaries, against plain computations. All rows are made up."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from compare import pieces_of

from tessera.operators.merge import KeyedTable
from tessera.plans.health.silver import latest_encounters
from tessera.plans.health.bronze import bronze_view
from tessera.plans.health.summaries import dashboard_cube, measures_for, summarise_encounters
from tessera.storage import AppendTable, TableStore
from tessera.streaming.encounter_merge import RAW_ENCOUNTER_SCHEMA, run_encounter_stream
from tessera.sources.delimited import DelimitedFormat, text_schema
from tessera.streaming.folder_load import load_delimited_folder, load_folder
from tessera.streaming.patient_history import HistoryStream
from tessera.streaming.payor_costs import PayorCosts

VERSIONS = "id string, name string, born date, changed timestamp_ntz"


def history_by_hand(rows):
    """(id, valid_from, valid_to) of all versions."""
    times = {}
    for key, _, _, changed in rows:
        if key is not None and changed is not None:
            times.setdefault(key, set()).add(changed)
    return sorted((k, t, n) for k, seen in times.items() for t, n in zip(sorted(seen), [*sorted(seen)[1:], None]))


def test_history_takes_versions_in_any_order(spark, tmp_path):
    rng = random.Random(1)
    start = dt.datetime(2024, 1, 1, 0, 0, 0, 123456)
    rows = [(f"p{rng.randrange(12)}", rng.choice([None, "", 'a "b"\n', "ü"]), dt.date(1999, 1, 2), start + dt.timedelta(hours=rng.randrange(60))) for _ in range(150)]
    rows += [(None, "x", None, start), ("p1", "x", None, None), ("", "no text", None, start)]
    schema = spark.createDataFrame([], VERSIONS).schema
    history = HistoryStream(AppendTable(spark, str(tmp_path / "history")), "id", "changed", schema.names, schema)
    landing, done = tmp_path / "in", []
    for first in range(0, len(rows), 51):
        part = rows[first : first + 51] + done[:5]  # some are delivered again
        spark.createDataFrame(part, schema).repartition(2).write.parquet(f"{landing}/{first}")
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{landing}/*")
        done += part
        found = history.consume(stream, str(tmp_path / "progress")).collect()
        assert sorted((r["id"], r["valid_from"], r["valid_to"]) for r in found) == history_by_hand(done)
        assert all(r["is_current"] == (r["valid_to"] is None) and r["changed"] == r["valid_from"] for r in found)
        assert {tuple(r)[:4] for r in found} <= set(done)


def test_a_small_delivery_writes_only_its_own_versions(spark, tmp_path):
    schema = spark.createDataFrame([], VERSIONS).schema
    table = AppendTable(spark, str(tmp_path / "history"))
    history = HistoryStream(table, "id", "changed", schema.names, schema)
    stream = spark.readStream.schema(schema).parquet(f"{tmp_path}/in/*")
    day = lambda n: dt.datetime(2024, 1, n)
    spark.createDataFrame([(f"p{i}", "a", None, day(10)) for i in range(50)], schema).write.parquet(f"{tmp_path}/in/1")
    history.consume(stream, str(tmp_path / "progress"))
    before = table.batch_ids()
    spark.createDataFrame([("p7", "late", None, day(5))], schema).write.parquet(f"{tmp_path}/in/2")
    found = history.consume(stream, str(tmp_path / "progress"))
    assert [tuple(r) for r in found.filter("id = 'p7'").orderBy("valid_from").select("name", "valid_from", "valid_to").collect()] == [("late", day(5), day(10)), ("a", day(10), None)]
    added = table.read(only=[i for i in table.batch_ids() if i not in before])
    assert {r["key"] for r in added.collect()} == {"p7"}


def test_streams_with_progress_of_their_own_share_a_history(spark, tmp_path):
    schema = spark.createDataFrame([], VERSIONS).schema
    history = HistoryStream(AppendTable(spark, str(tmp_path / "history")), "id", "changed", schema.names, schema)
    day = lambda n: dt.datetime(2024, 1, n)
    for name, days in (("a", [3, 9]), ("b", [5, 9])):
        spark.createDataFrame([("p1", name, None, day(n)) for n in days], schema).write.parquet(f"{tmp_path}/{name}")
        found = history.consume(spark.readStream.schema(schema).parquet(f"{tmp_path}/{name}"), f"{tmp_path}/progress_{name}")
    assert [tuple(r) for r in found.orderBy("valid_from").select("name", "valid_from", "valid_to").collect()] == [
        ("a", day(3), day(5)), ("b", day(5), day(9)), ("a", day(9), None)
    ]


def encounters(rng, n):
    """Raw encounter records with repeated ids, missing values and changed payors; of no two with one id is either as good as the other."""
    names = [f.name for f in RAW_ENCOUNTER_SCHEMA.fields]
    rows = []
    for i in range(n):
        values = dict.fromkeys(names)
        month = rng.randrange(1, 5)
        values.update(
            id=rng.choice([None, *[f"e{i}" for i in range(n // 3)]]),
            start_ts=rng.choice([None, f"2024-0{month}-03T10:00:00"]),
            stop_ts=rng.choice([None, f"2024-0{month}-03T1{rng.randrange(10)}:00:00"]),
            patient=f"p{rng.randrange(n // 4)}", organization="o",
            payor=rng.choice([None, "", "a", "b"]), encounterclass=rng.choice([None, "inpatient", "wellness"]),
            total_claim_cost=f"{i}.25", payer_coverage=rng.choice([None, "0.50"]),
        )
        rows.append(tuple(values[c] for c in names))
    return rows


def test_payor_costs_take_back_what_corrections_replace(spark, tmp_path):
    rows = encounters(random.Random(2), 300)
    costs = PayorCosts(spark, str(tmp_path / "costs"))
    for first in (0, 100, 200):
        spark.createDataFrame(rows[first : first + 100] + rows[:7], RAW_ENCOUNTER_SCHEMA).repartition(2).write.parquet(f"{tmp_path}/in/{first}")
        stream = spark.readStream.schema(RAW_ENCOUNTER_SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{tmp_path}/in/*")
        totals = costs.consume(stream, str(tmp_path / "progress"))
        silver = latest_encounters(bronze_view(spark.read.parquet(f"{tmp_path}/in/*"), "bronze_encounters"))
        expected = silver.groupBy("payor_id").agg({"*": "count", "total_claim_cost": "sum", "payer_coverage": "sum"})
        got = totals.groupBy("payor_id").agg({"encounters": "sum", "total_claim_cost": "sum", "payer_coverage": "sum"})
        key = lambda r: r[0]
        assert {key(r): (r["sum(encounters)"], r["sum(total_claim_cost)"], r["sum(payer_coverage)"]) for r in got.collect()} == {
            key(r): (r["count(1)"], r["sum(total_claim_cost)"], r["sum(payer_coverage)"]) for r in expected.collect()
        }
        assert totals.dropDuplicates(["payor_id", "year", "month_number"]).count() == totals.count()


def test_streams_add_to_loaded_tables(spark, tmp_path):
    rows = [r for r in encounters(random.Random(3), 200) if r[0]]
    raw = spark.createDataFrame(rows, RAW_ENCOUNTER_SCHEMA)
    whole = latest_encounters(bronze_view(raw, "bronze_encounters")).count()
    table = KeyedTable(spark, str(tmp_path / "silver"), "encounter_id", ["stop_time", "total_claim_cost", "payer_coverage"])
    table.merge(latest_encounters(bronze_view(raw, "bronze_encounters")))
    for i in (1, 2):
        spark.createDataFrame(rows[i : i + 1], RAW_ENCOUNTER_SCHEMA).write.parquet(f"{tmp_path}/in/{i}")
        assert run_encounter_stream(spark, f"{tmp_path}/in/*", str(tmp_path / "silver"), str(tmp_path / "progress")).count() == whole
    assert table.merge(latest_encounters(bronze_view(raw.limit(3), "bronze_encounters"))).count() == whole

    loaded = AppendTable(spark, str(tmp_path / "loaded"))
    loaded.write_batch(loaded.next_batch_id(), spark.range(100).selectExpr("CAST(id AS string) AS value"))
    (tmp_path / "files").mkdir()
    for i in (1, 2):
        (tmp_path / "files" / f"{i}.txt").write_text("x\ny\n")
        schema = spark.range(0).selectExpr("'' AS value").schema
        assert load_folder(spark, str(tmp_path / "files"), "text", schema, loaded, str(tmp_path / "folder_progress")).count() == 100 + 2 * i


def test_summaries_answer_any_slice(spark, tmp_path):
    rng = random.Random(4)
    silver = latest_encounters(bronze_view(spark.createDataFrame([r for r in encounters(rng, 4000) if r[0]], RAW_ENCOUNTER_SCHEMA), "bronze_encounters")).cache()
    stored = TableStore(spark, str(tmp_path)).replace("summaries", summarise_encounters(silver))
    rows = [(r["start_time"] and r["start_time"].date().replace(day=1), r["payor_id"], r["encounter_class"], r) for r in silver.collect()]

    def exact(fits):
        chosen = [r[3] for r in rows if fits(r)]
        sums = [[r[c] for r in chosen if r[c] is not None] for c in ("total_claim_cost", "payer_coverage", "patient_responsibility")]
        return len(chosen), len({r["patient_id"] for r in chosen}), *(sum(s) if s else None for s in sums)

    for _ in range(6):
        slicers = [rng.choice([None, rng.sample(sorted({r[i] for r in rows}, key=str), rng.randrange(1, 3))]) for i in range(3)]
        got = tuple(measures_for(stored, *slicers).first())
        expected = exact(lambda r: all(s is None or r[i] in s for i, s in enumerate(slicers)))
        assert (got[0], *got[2:]) == (expected[0], *expected[2:]) and got[1] == pytest.approx(expected[1], rel=0.05)

    cube = dashboard_cube(stored).collect()
    assert len({tuple(r)[:6] for r in cube}) == len(cube)
    opened = lambda r: tuple(None if is_open else (v,) for is_open, v in zip(tuple(r)[:3], tuple(r)[3:6]))
    assert {opened(r) for r in cube} == {tuple(None if m >> i & 1 else (r[i],) for i in range(3)) for r in rows for m in range(8)}
    for r in rng.sample(cube, 25):
        expected = exact(lambda row: all(o is None or o == (row[i],) for i, o in enumerate(opened(r))))
        assert (r["encounters"], *tuple(r)[8:]) == (expected[0], *expected[2:]) and r["patients"] == pytest.approx(expected[1], rel=0.05)
    assert dashboard_cube(stored.limit(0)).count() == 0


def test_quoted_files_of_a_folder_load_once(spark, tmp_path):
    fmt = DelimitedFormat(sep=",", quote='"', empty_is_null=False, values_span_records=True)
    table = AppendTable(spark, str(tmp_path / "table"))

    def load():
        found = load_delimited_folder(spark, str(tmp_path / "in"), fmt, text_schema(["id", "t"]), table, str(tmp_path / "progress"), run_col="run")
        return found and sorted(map(tuple, found.collect()))

    (tmp_path / "in" / "a b%20").mkdir(parents=True)
    (tmp_path / "in" / "a b%20" / "ü 1.csv").write_text('id,t\n1,"x\ny"\n')
    with pieces_of(spark, 8):
        assert load() == load() == [("1", "x\ny", 1)]
        (tmp_path / "in" / "2.csv").write_text('id,t\n2,\n3,""\n')
        (tmp_path / "in" / "empty.csv").write_text("")
        load()
        assert {tuple(r) for r in table.read().collect()} == {("1", "x\ny", 1), ("2", None, 2), ("3", "", 2)}
