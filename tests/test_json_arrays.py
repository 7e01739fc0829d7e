"""JSON arrays are split without losing elements or digits."""

from __future__ import annotations

import json
import os
import random

import pytest
from tessera.sources.documents import read_json_documents, text_at
from tessera.storage import AppendTable
from tessera.streaming.folder_load import load_folder


def test_large_array_is_read_whole(spark, tmp_path):
    n = 140_000
    body = "[" + ",\n".join(json.dumps({"i": i, "text": "x" * 1000}) for i in range(n)) + "]"
    (tmp_path / "large.json").write_text(body)
    docs = read_json_documents(spark, str(tmp_path), strip_outer_array=True)
    assert docs.select(text_at("doc", "$.i").cast("int").alias("i")).selectExpr("count(distinct i)").first()[0] == n


def test_late_files_with_old_dates_are_loaded(spark, tmp_path):
    landing = tmp_path / "in"
    landing.mkdir()
    table = AppendTable(spark, str(tmp_path / "table"))
    schema = spark.range(0).selectExpr("'' AS value").schema
    load = lambda: load_folder(spark, str(landing), "text", schema, table, str(tmp_path / "progress"))
    (landing / "new.txt").write_text("new\n")
    load()
    (landing / "old.txt").write_text("old\n")
    month = 30 * 86_400
    os.utime(landing / "old.txt", (os.path.getmtime(landing / "new.txt") - month,) * 2)
    assert sorted(r[0] for r in load().collect()) == ["new", "old"]
