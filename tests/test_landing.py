"""Listings and audits of landing folders, and the comparison of table copies. All contents are made up."""

from __future__ import annotations

import bz2
import gzip
import random

import pytest

from tessera.operators.differences import differing_rows
from tessera.sources import landing
from tessera.sources.delimited import list_files

FILES = {
    "a.json": b'[1, {"b": "x, y"}, null]',
    "deep/er/a b%20ü.json": gzip.compress(b"[1]") + gzip.compress(b" "),
    "deep/plain.csv.gz": b"a,b\n1,2\n",
    "deep/packed.csv": gzip.compress(b"a,b\n3,4\n"),
    "deep/empty.json": b"",
    "_SUCCESS": b"",
    ".hidden/x.GZ": gzip.compress(b""),
    "torn.gz": gzip.compress(b"[1, 2]")[:-6],
    "old.txt": bz2.compress(b"a,b\n5,6\n"),
}


@pytest.fixture
def folder(tmp_path):
    for name, content in FILES.items():
        path = tmp_path / "in" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)
    (tmp_path / "in" / "no files").mkdir()
    return tmp_path / "in"


@pytest.mark.parametrize("folders", [1, 2, 256])
def test_every_file_is_listed(spark, folder, monkeypatch, folders):
    monkeypatch.setattr(landing, "FOLDERS", folders)
    for root in (str(folder), f"file:{folder}/", f"file://{folder}"):
        found = {r["relative_path"]: r["size_bytes"] for r in list_files(spark, root).collect()}
        assert found == {name: len(content) for name, content in FILES.items()}


def test_audit_tells_content_from_name(spark, folder):
    found = {r["relative_path"]: tuple(r)[1:] for r in landing.audit_folder(spark, str(folder)).collect()}
    assert found == {
        "a.json": (False, False, 24, 3),
        "deep/er/a b%20ü.json": (True, True, 4, 1),
        "deep/plain.csv.gz": (False, True, 8, None),
        "deep/packed.csv": (True, True, 8, None),
        "deep/empty.json": (False, False, 0, 0),
        "_SUCCESS": (False, False, 0, 0),
        ".hidden/x.GZ": (True, False, 0, 0),
        "torn.gz": (True, False, None, None),
        "old.txt": (False, False, len(FILES["old.txt"]), None),
    }


def test_files_are_read_by_their_content(spark, folder):
    paths = [p for p in landing.readable_paths(spark, str(folder)) if "csv" in p or "old" in p]
    found = {tuple(r) for r in spark.read.option("header", "true").csv(paths).collect()}
    assert found == {("1", "2"), ("3", "4"), ("5", "6")}


@pytest.mark.parametrize("buckets", [None, 1, 64])
def test_copies_are_compared_row_by_row(spark, buckets):
    rng = random.Random(1)
    first = {f"k{i}": (rng.choice([None, "", "a"]), rng.randrange(3)) for i in range(300)}
    second = {k: v for k, v in first.items() if rng.random() > 0.05} | {f"n{i}": ("a", 1) for i in range(5)}
    for k in rng.sample(sorted(second), 40):
        second[k] = rng.choice([None, "", "a"]), second[k][1] + rng.randrange(2)
    frames = [spark.createDataFrame([(k, *v) for k, v in copy.items()] + [(None, "x", 0)], "id string, t string, n int") for copy in (first, second)]

    def by_hand(a, b):
        found = {(k, "removed", None) for k in a.keys() - b.keys()} | {(k, "added", None) for k in b.keys() - a.keys()}
        return found | {(k, "changed", ",".join(c for c, x, y in zip("tn", a[k], b[k]) if x != y)) for k in a.keys() & b.keys() if a[k] != b[k]}

    assert {tuple(r) for r in differing_rows(*frames, "id", buckets).collect()} == by_hand(first, second)
    assert {tuple(r) for r in differing_rows(*frames[::-1], "id", buckets).collect()} == by_hand(second, first)
    assert differing_rows(frames[0], frames[0].repartition(3), "id", buckets).count() == 0
    assert differing_rows(frames[0].limit(0), frames[0].limit(0), "id", buckets).count() == 0
