"""Edge rows of the column functions, built here."""

from __future__ import annotations

import datetime as dt
import decimal

from pyspark.sql import functions as F

from tessera.functions import (
    minutes_crossed,
    parse_iso_date,
    parse_iso_timestamp,
    parse_money,
    parse_post_date,
    parse_whole_number,
    sum_of_three,
    title_case,
)
from tessera.plans.health.silver import age_at, age_band


def one_col(spark, values, expr, type_name="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {type_name}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_money(spark):
    got = one_col(spark, ["1.005", " 7 ", "1,000", "1e20", "$5", "N/A", "", None, "-0.005", "+3", ".5", "123456789012"], parse_money)
    D = decimal.Decimal
    assert got == [D("1.01"), D("7.00"), None, None, None, None, None, None, D("-0.01"), D("3.00"), D("0.50"), None]


def test_whole_number(spark):
    assert one_col(spark, ["2.5", "n/a", "3"], parse_whole_number) == [decimal.Decimal(3), None, decimal.Decimal(3)]


def test_dates(spark):
    got = one_col(spark, ["2020-01-02T03:04:05Z", "2020", "2020-01-02 junk", " 2020-01-02 ", "01/02/2020", "2020-01-40", ""], parse_iso_date)
    assert got == [dt.date(2020, 1, 2), None, None, dt.date(2020, 1, 2), None, None, None]


def test_timestamps(spark):
    got = one_col(
        spark,
        ["2020-01-02T03:04:05Z", "2020-01-02 03:04:05.5+05:30", "2020-01-02", "2020-01-02T03:04", "not a time"],
        parse_iso_timestamp,
    )
    assert got == [
        dt.datetime(2020, 1, 2, 3, 4, 5),
        dt.datetime(2020, 1, 2, 3, 4, 5, 500000),
        dt.datetime(2020, 1, 2),
        None,
        None,
    ]


def test_minutes_crossed(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2020, 1, 1, 10, 0, 59), dt.datetime(2020, 1, 1, 10, 1, 1)), (dt.datetime(2020, 1, 2), dt.datetime(2020, 1, 1, 23, 59, 59))],
        "s timestamp_ntz, e timestamp_ntz",
    )
    assert [r[0] for r in df.select(minutes_crossed("s", "e")).collect()] == [1, -1]


def test_age_and_band(spark):
    df = spark.createDataFrame(
        [(dt.date(2000, 12, 31), None), (dt.date(2008, 6, 1), None), (None, None), (dt.date(1950, 1, 1), dt.date(1960, 1, 1))],
        "b date, d date",
    )
    rows = df.select(age_at(F.col("b"), F.col("d"), dt.date(2025, 1, 1)).alias("a")).select("a", age_band(F.col("a"))).collect()
    assert [tuple(r) for r in rows] == [(25, "18-34"), (17, "0-17"), (None, "65+"), (10, "0-17")]


def test_title_case_laws(spark):
    values = ["o'NEIL", "mcDONALD  smith-JONES", "ßtraße", "İSTANBUL", None, "élan ÉCOLE"]
    once = one_col(spark, values, title_case)
    assert once == ["O'neil", "Mcdonald  Smith-jones", "ßtraße", "İstanbul", None, "Élan École"]
    assert one_col(spark, once, title_case) == once
    assert one_col(spark, [v.upper() if v else v for v in values], title_case)[:2] == once[:2]


def test_post_date(spark):
    got = one_col(spark, ["Thu May 30 09:45:52 +0000 2024", "2024-05-30", None], parse_post_date)
    assert got == [dt.date(2024, 5, 30), None, None]


def test_sum_of_three(spark):
    df = spark.createDataFrame([(decimal.Decimal("-10.5"), decimal.Decimal("2"), decimal.Decimal("1000"))], "a decimal(12,2), b decimal(12,2), c decimal(12,2)")
    assert df.select(sum_of_three("a", "b", "c")).first()[0] == decimal.Decimal("991.50")


def test_sql_functions_match_column_functions(spark):
    from tessera.functions import register_sql_functions

    register_sql_functions(spark)
    row = spark.sql("SELECT title_case(\"o'NEIL  mcDONALD\") AS t, sum_of_three(-10.5, 2, 1000) AS s").first()
    assert row["t"] == "O'neil  Mcdonald"
    assert float(row["s"]) == 991.5


def test_json_documents_and_folder_load(spark, tmp_path):
    import json

    from tessera.sources.documents import is_timestamp_without_zone, read_json_documents
    from tessera.storage import AppendTable
    from tessera.streaming.folder_load import load_folder

    folder = tmp_path / "logs"
    folder.mkdir()
    # Made-up event documents for the test.
    (folder / "a.json").write_text(json.dumps([{"e": "login"}, None, {"e": "logout"}]))
    docs = read_json_documents(spark, str(folder), strip_outer_array=True)
    assert docs.count() == 3
    from tessera.sources.documents import load_json, text_at

    stored = load_json(spark, str(folder), AppendTable(spark, str(tmp_path / "docs")), strip_outer_array=True)
    assert sorted((r[0] or "") for r in stored.select(text_at("doc", "$.e")).collect()) == ["", "login", "logout"]
    flag = spark.sql("SELECT TIMESTAMP_NTZ'2020-01-01 00:00:00' AS t, TIMESTAMP'2020-01-01 00:00:00' AS z")
    assert tuple(flag.select(is_timestamp_without_zone("t"), is_timestamp_without_zone("z")).first()) == (True, False)

    landing = tmp_path / "landing"
    landing.mkdir()
    (landing / "1.csv").write_text("a,1\nb,2\n")
    table = AppendTable(spark, str(tmp_path / "table"))
    schema = spark.createDataFrame([], "k string, v int").schema
    first = load_folder(spark, str(landing), "csv", schema, table, str(tmp_path / "ckpt"))
    assert first.count() == 2
    (landing / "2.csv").write_text("c,3\n")
    again = load_folder(spark, str(landing), "csv", schema, table, str(tmp_path / "ckpt"))
    assert sorted(r["k"] for r in again.collect()) == ["a", "b", "c"]


def test_line_breaks_and_far_offsets(spark):
    assert one_col(spark, ["12.5\n", "12.5"], parse_money) == [None, decimal.Decimal("12.50")]
    assert one_col(spark, ["2020-01-02\n", "2020-01-02T10:00:00+19:00", "2020-01-02T25:00:00"], parse_iso_date) == [None, dt.date(2020, 1, 2), None]
    assert one_col(spark, ["2020-01-02T10:00:00-19:30", "2020-01-02T10:00:00.25\n"], parse_iso_timestamp) == [dt.datetime(2020, 1, 2, 10), None]


def test_title_case_does_not_depend_on_case(spark):
    upper, lower = one_col(spark, ["ΟΔΟΣ ΣΑΣ", "οδοσ σασ"], title_case)
    assert upper == lower == "Οδοσ Σασ"
