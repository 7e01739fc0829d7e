"""Document, relational and exploration queries against DuckDB restatements."""

from __future__ import annotations

import pytest
from compare import assert_same_rows, duckdb_rows, normalized

from tessera.plans import social, tpch
from tessera.plans.health import exploration

DIRS = ["sf0.01", "odd"]


@pytest.mark.parametrize("table_dir_name", DIRS)
def test_sorted_outputs_are_in_order(spark, data_root, table_dir_name):
    table_dir = f"{data_root}/{table_dir_name}"
    dates = [r[0] for r in social.posts_by_date(spark, table_dir).select("created_date").collect()]
    known = [d for d in dates if d is not None]
    assert known == sorted(known)
    assert all(d is None for d in dates[len(known):])
    seg = [r["customers"] for r in tpch.market_segment_counts(spark, table_dir).collect()]
    assert seg == sorted(seg, reverse=True)
    names = [(r["r_name"], r["n_name"]) for r in tpch.nation_region_lookup(spark, table_dir).collect()]
    assert names == sorted(names, key=lambda p: tuple((x is None, x or "") for x in p))


@pytest.mark.parametrize("table_dir_name", DIRS)
def test_patient_provider_bridge(spark, data_root, table_dir_name):
    """Latest-version ties may keep any names, so compare the link columns."""
    table_dir = f"{data_root}/{table_dir_name}"
    got = exploration.patient_provider_bridge(spark, table_dir)
    cols, rows = duckdb_rows(table_dir, exploration.PATIENT_PROVIDER_BRIDGE_SQL)
    assert got.columns == cols
    keep = ["encounter_id", "patient_id", "provider_id", "doctor_name"]
    idx = [cols.index(c) for c in keep]
    assert normalized([tuple(r) for r in got.select(*keep).collect()]) == normalized(
        [tuple(r[i] for i in idx) for r in rows]
    )


@pytest.mark.parametrize("table_dir_name", DIRS)
def test_order_intake(spark, data_root, table_dir_name):
    from tessera.plans import retail

    table_dir = f"{data_root}/{table_dir_name}"
    orders = retail.order_intake(spark, table_dir)
    assert orders.columns == retail.ORDER_COLUMNS
    keys = [r[0] for r in orders.select("order_uid").collect()]
    assert len(keys) == len(set(keys)) and min(keys) >= 1
    assert_same_rows(
        orders.select("form_id", "order_filled", "name_on_order", "ingredients", "order_ts"),
        table_dir,
        retail.ORDERS_WITHOUT_KEY_SQL,
    )
    assert all(r[0].endswith(" ") for r in orders.select("ingredients").collect())


def test_product_web_catalog(spark, data_root):
    from tessera.plans import retail

    table_dir = f"{data_root}/sf0.01"
    got = retail.product_web_catalog(spark, table_dir).collect()
    nations = spark.read.parquet(f"{table_dir}/nation.parquet").count()
    assert len(got) == nations
    sizes = sorted({str(r[0]) for r in spark.read.parquet(f"{table_dir}/part.parquet").select("p_size").collect() if r[0] is not None})
    for row in got:
        assert row["sizes"] == ", ".join(sizes)
        assert row["picture"].endswith(".png")
        assert row["suggestion"].startswith("Goes well with: ") and row["suggestion"].count("band") == 2


def test_orders_with_many_picks_keep_pick_order(spark):
    import datetime as dt

    from tessera.plans.retail import build_orders

    t = dt.datetime(2024, 1, 1)
    # Made-up order-form picks: one form with 3,000 picks, one with an empty and a NULL name.
    rows = [(i, 1, "Big", 3001 - i, f"f{3001 - i}", t) for i in range(1, 3001)]
    rows += [(5001, 2, None, 1, " ", t), (5002, 2, "x", 2, None, t), (5003, 2, "x", 3, "Kiwi", t)]
    picks = spark.createDataFrame(rows, "pick_id long, form_id long, name_on_order string, pick_no int, fruit_name string, picked_at timestamp_ntz")
    got = {r["form_id"]: r for r in build_orders(picks).collect()}
    assert got[1]["ingredients"] == "".join(f"f{n} " for n in range(1, 3001))
    assert got[2]["ingredients"] == "Kiwi " and got[2]["name_on_order"] is None
