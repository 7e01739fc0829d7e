"""Files that many tasks read at once give the same rows however they are cut. All values are made up."""

from __future__ import annotations

import csv
import gzip
import io
import random

import pytest
from compare import pieces_of

from tessera.sources.delimited import DelimitedFormat, read_delimited, read_with_damage, text_schema

QUOTED = DelimitedFormat(sep=",", quote='"', empty_is_null=False, values_span_records=True)


def open_by_hand(line, opened):
    """One character at a time."""
    state, i = "value" if opened else "start", 0
    while i < len(line):
        c = line[i]
        if state == "value" and c == '"':
            if line[i + 1 : i + 2] == '"':
                i += 1
            else:
                state = "rest"
        elif state == "start":
            state = {'"': "value", ",": "start"}.get(c, "rest")
        elif state == "rest" and c == ",":
            state = "start"
        i += 1
    return state == "value"


def made_up_rows(rng, n):
    odd = ['a,"b"\nc', "\n\n", "", None, "ünï\r\ncode", 'he said "no"', " padded ", "5 apples", "x" * 300 + "\n" + "y" * 300, '"', ",", "\n,\n"]
    return [(str(i), rng.choice(odd), rng.choice(odd)) for i in range(n)]


def as_file(rows, end="\n"):
    out = io.StringIO()
    for row in [("id", "a", "b"), *rows]:
        out.write(",".join("" if v is None else '"' + v.replace('"', '""') + '"' for v in row) + end)
    return out.getvalue().encode()


@pytest.mark.parametrize("size", [64, 1000, 1 << 27])
def test_quoted_files_have_the_same_rows_in_any_pieces(spark, tmp_path, size):
    rng = random.Random(2)
    rows, more = made_up_rows(rng, 400), made_up_rows(rng, 30)
    (tmp_path / "one.csv").write_bytes(as_file(rows))
    (tmp_path / "two.csv.gz").write_bytes(gzip.compress(as_file(more)))
    (tmp_path / "three.csv").write_bytes(b"id,a,b\n")
    with pieces_of(spark, size):
        df = read_delimited(spark, str(tmp_path), QUOTED, text_schema(["id", "a", "b"]))
        if size < 1 << 20:
            assert df.rdd.getNumPartitions() > 8
        assert sorted(map(tuple, df.collect()), key=str) == sorted(rows + more, key=str)


def test_other_separators_and_stray_quotes(spark, tmp_path):
    body = 'id|a\r1|5" pipe\r2|"x\ry"\r3| "z"\r\r4|"""q"""'
    (tmp_path / "f.txt").write_text(body, newline="")
    fmt = DelimitedFormat(sep="|", quote='"', record_sep="\r", values_span_records=True)
    with pieces_of(spark, 5):
        found = read_delimited(spark, str(tmp_path), fmt, text_schema(["id", "a"])).collect()
    assert sorted(map(tuple, found)) == [("1", '5" pipe'), ("2", "x\ry"), ("3", ' "z"'), ("4", '"q"')]


def test_carriage_returns_before_line_feeds_are_dropped(spark, tmp_path):
    (tmp_path / "f.csv").write_bytes(as_file([("1", "a\r\nb", None)], end="\r\n"))
    assert [tuple(r) for r in read_delimited(spark, str(tmp_path), QUOTED, text_schema(["id", "a", "b"])).collect()] == [("1", "a\r\nb", None)]


@pytest.mark.parametrize("size", [50, 1 << 27])
def test_damaged_records_leave_their_neighbours_alone(spark, tmp_path, size):
    records = ['"1","a\nb"', '"2"', '"3","c","x"', '"4",', '"5",""', '"6","d\ne","x\n"', '"7","ü"']
    (tmp_path / "f.csv").write_text('"id","a"\n' + "\n".join(records * 20) + "\n")
    with pieces_of(spark, size):
        found = read_with_damage(spark, str(tmp_path), QUOTED, ["id", "a"]).distinct().collect()
    good = {("1", "a\nb", None), ("4", None, None), ("5", "", None), ("7", "ü", None)}
    assert {tuple(r) for r in found} == good | {(None, None, r) for r in (records[1], records[2], records[5])}
