"""Incremental jobs resume where they stopped: streams and file loads over small built inputs."""

from __future__ import annotations

import datetime as dt
import json
from tessera.storage import TableStore
from tessera.streaming.encounter_merge import RAW_ENCOUNTER_SCHEMA, run_encounter_stream
from tessera.streaming.game_events import run_event_count_stream


def _log_file(events):
    # Made-up game events for the test.
    return json.dumps([{"user_login": u, "user_event": e, "datetime_iso8601": "2024-01-01T00:00:00Z"} for u, e in events])


def test_event_stream_counts_each_file_once_across_restarts(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    (landing / "a.json").write_text(_log_file([("u1", "login"), ("u1", "logout")]))
    store = TableStore(spark, str(tmp_path / "counts"))
    ckpt = str(tmp_path / "ckpt")
    first = {(r[0], r[1]): r[2] for r in run_event_count_stream(spark, str(landing), store, ckpt).collect()}
    assert first == {("u1", "login"): 1, ("u1", "logout"): 1}
    (landing / "b.json").write_text(_log_file([("u1", "login"), ("u2", None)]))
    again = {(r[0], r[1]): r[2] for r in run_event_count_stream(spark, str(landing), store, ckpt).collect()}
    assert again == {("u1", "login"): 2, ("u1", "logout"): 1, ("u2", None): 1}
    # A restart with nothing new changes nothing.
    same = {(r[0], r[1]): r[2] for r in run_event_count_stream(spark, str(landing), store, ckpt).collect()}
    assert same == again


def test_later_deliveries_of_a_file_replace_earlier_ones(spark, tmp_path):
    def deliver(folder, name, body):
        (tmp_path / "in" / folder).mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / folder / name).write_text(body)

    def counts():
        found = run_event_count_stream(spark, str(tmp_path / "in"), TableStore(spark, str(tmp_path / "counts")), str(tmp_path / "ckpt"), deliveries=True)
        return {(r[0], r[1]): r[2] for r in found.collect()}

    deliver("2", "a.json", _log_file([("u1", "login"), ("u1", "login"), ("u2", "login")]))
    deliver("2", "b.json", _log_file([("u1", "login")]))
    assert counts() == {("u1", "login"): 3, ("u2", "login"): 1}
    deliver("1", "a.json", _log_file([("u9", "older")]))
    deliver("3", "a.json", _log_file([("u1", "login"), (None, "logout")]))
    assert counts() == {("u1", "login"): 2, (None, "logout"): 1}
    deliver("4", "a.json", "not an array")
    assert counts() == {("u1", "login"): 1}


def test_encounter_stream_merge_resumes(spark, tmp_path):
    cols = [f.name for f in RAW_ENCOUNTER_SCHEMA.fields]

    def row(i, stop, total):
        # Made-up encounter records for the test.
        values = {c: None for c in cols}
        values.update(id=i, start_ts="2024-01-01T10:00:00", stop_ts=stop, patient="p", organization="o", total_claim_cost=total)
        return tuple(values[c] for c in cols)

    landing = str(tmp_path / "landing")
    spark.createDataFrame([row("e1", "2024-01-01T11:00:00", "10.00"), row("e2", None, "5")], RAW_ENCOUNTER_SCHEMA).write.parquet(landing + "/1")
    table, ckpt = str(tmp_path / "silver"), str(tmp_path / "ckpt")
    run_encounter_stream(spark, landing + "/*", table, ckpt)
    # A later, losing record for e1 and a winning one for e2 arrive after a restart.
    spark.createDataFrame([row("e1", "2024-01-01T10:30:00", "99.00"), row("e2", "2024-01-01T12:00:00", "1")], RAW_ENCOUNTER_SCHEMA).write.parquet(landing + "/2")
    got = {r["encounter_id"]: (r["stop_time"], str(r["total_claim_cost"])) for r in run_encounter_stream(spark, landing + "/*", table, ckpt).collect()}
    assert got == {
        "e1": (dt.datetime(2024, 1, 1, 11, 0), "10.00"),
        "e2": (dt.datetime(2024, 1, 1, 12, 0), "1.00"),
    }
