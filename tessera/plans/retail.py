"""Retail worked examples: an order form's picks to orders, and a product catalog.

Orders are built per form with an ordered aggregate. The catalog joins a
file listing to products and offers every size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import title_case
from tessera.operators.keys import StoredSequence
from tessera.operators.mutate import with_defaults
from tessera.session import scratch_dir
from tessera.storage import AppendTable, TableStore

ORDER_COLUMNS = ["form_id", "order_uid", "order_filled", "name_on_order", "ingredients", "order_ts"]


def build_orders(picks: DataFrame) -> DataFrame:
    """One order per form with at least one kept pick.

    A repeated pick_id is one pick. A pick is kept when its fruit name is
    not NULL and not empty after trimming spaces. Ingredients are the kept
    names as stored, in ascending pick order, each followed by one space.
    The name is the one on the form's first pick; the order time is the
    form's latest pick. Nothing limits the number of picks.
    """
    unique = picks.dropDuplicates(["pick_id"])
    kept = F.col("fruit_name").isNotNull() & (F.trim("fruit_name") != "")
    # Ingredient text is built in two levels: first per (form, block of pick
    # numbers), then per form from the ordered blocks, so a form with a huge
    # number of picks is split over many groups before its text is joined.
    block = F.floor(F.col("pick_no") / F.lit(PICKS_PER_BLOCK)).alias("_block")
    pieces = (
        unique.filter(kept)
        .groupBy("form_id", block)
        .agg(F.sort_array(F.collect_list(F.struct("pick_no", "pick_id", "fruit_name"))).alias("_picks"))
        .select(
            "form_id",
            "_block",
            F.array_join(F.transform("_picks", lambda p: F.concat(p["fruit_name"], F.lit(" "))), "").alias("_text"),
        )
    )
    texts = pieces.groupBy("form_id").agg(F.sort_array(F.collect_list(F.struct("_block", "_text"))).alias("_parts")).select(
        "form_id", F.array_join(F.transform("_parts", lambda p: p["_text"]), "").alias("ingredients")
    )
    per_form = unique.groupBy("form_id").agg(
        F.min_by("name_on_order", F.struct("pick_no", "pick_id")).alias("name_on_order"),
        F.max("picked_at").alias("order_ts"),
    )
    return per_form.join(texts, "form_id").select("form_id", "name_on_order", "ingredients", "order_ts")


#: Picks per block when building an order's ingredient text.
PICKS_PER_BLOCK = 1024


def order_intake(spark: SparkSession, table_dir: str) -> DataFrame:
    """Turn order-form picks into order rows and append them to a new orders table."""
    picks = spark.read.parquet(f"{table_dir.rstrip('/')}/fruit_picks.parquet")
    orders = with_defaults(build_orders(picks), {"order_filled": F.lit(False), "order_ts": F.localtimestamp()})
    seq = StoredSequence(TableStore(spark, scratch_dir(spark, "sequences")), "order_uid", start=1, step=1)
    numbered = seq.assign(orders, "order_uid")
    table = AppendTable(spark, scratch_dir(spark, "orders"))
    table.write_batch(table.next_batch_id(), numbered.select(*ORDER_COLUMNS))
    return table.read()


def display_name(file_name) -> "F.Column":
    """'navy_blue.png' → 'Navy Blue'."""
    base = F.regexp_replace(file_name, r"\.png$", "")
    return title_case(F.replace(base, F.lit("_"), F.lit(" ")))


def catalog(listing: DataFrame, products: DataFrame, sizes: DataFrame) -> DataFrame:
    """Product image files joined to products, offered in every size.

    ``listing`` has relative_path; ``products`` has color_or_style, price
    and file_name; ``sizes`` has size. Every product row meets every distinct
    size, however many there are; that product is what the catalog is for.
    """
    matched = products.join(listing.select(F.col("relative_path").alias("file_name")), "file_name")
    return matched.crossJoin(sizes.select("size").distinct()).select(
        "color_or_style", "price", "file_name", display_name(F.col("file_name")).alias("display_name"), "size"
    )


def web_catalog(products: DataFrame, sizes: DataFrame, matches: DataFrame, accessories: DataFrame, items: DataFrame, asset_root: str) -> DataFrame:
    """Per product: price, picture address, all sizes in order, and what goes well with it.

    ``matches`` names an accessory set per product (color_or_style, set_code),
    ``accessories`` the items of each set (set_code, item_code) and ``items``
    what these are called (item_code, item). A product with no match, or whose
    set has no items with a name, gets a general line.
    """
    offered = sizes.agg(F.array_join(F.array_sort(F.collect_set("size")), ", ").alias("sizes"))
    sets = accessories.join(items, "item_code", "left").groupBy("set_code").agg(F.array_join(F.array_sort(F.collect_set("item")), ", ").alias("items"))
    suggested = F.when(F.col("items") != "", F.concat(F.lit("Goes well with: "), F.col("items")))
    return (
        products.join(matches, "color_or_style", "left")
        .join(sets, "set_code", "left")
        .crossJoin(offered)  # one row
        .select(
            "color_or_style",
            "price",
            F.concat_ws("/", F.lit(asset_root.rstrip("/")), "file_name").alias("picture"),
            "sizes",
            F.coalesce(suggested, F.lit("See our accessories")).alias("suggestion"),
        )
    )


def nation_products(nation: DataFrame) -> DataFrame:
    """One product per nation: its name as colour or style, a file name and a price."""
    return nation.select(
        F.col("n_name").alias("color_or_style"),
        F.concat(F.replace(F.lower("n_name"), F.lit(" "), F.lit("_")), F.lit(".png")).alias("file_name"),
        (F.lit(20) + F.col("n_nationkey")).cast("decimal(5,2)").alias("price"),
        "n_nationkey",
        "n_regionkey",
    )


def product_web_catalog(spark: SparkSession, table_dir: str) -> DataFrame:
    """Web catalog over nation-named products, part sizes and region-based accessories.

    Products are nations, sizes are those of the parts, and the accessory set
    of a product is that of its region: a headband and a wristband each.
    """
    base = table_dir.rstrip("/")
    products = nation_products(spark.read.parquet(f"{base}/nation.parquet"))
    region = spark.read.parquet(f"{base}/region.parquet")
    sizes = spark.read.parquet(f"{base}/part.parquet").select(F.col("p_size").cast("string").alias("size"))
    kinds = F.explode(F.array(F.lit("headband"), F.lit("wristband"))).alias("kind")
    goods = region.select("r_regionkey", "r_name", kinds).withColumn("item_code", F.concat_ws("-", "r_regionkey", "kind"))
    accessories = goods.select(F.col("r_regionkey").alias("set_code"), "item_code")
    items = goods.select("item_code", F.concat_ws(" ", "r_name", "kind").alias("item"))
    matches = products.select("color_or_style", F.col("n_regionkey").alias("set_code"))
    return web_catalog(products.drop("n_nationkey", "n_regionkey"), sizes, matches, accessories, items, "https://assets.example/catalog")


# Order rows without the sequence key (any unique numbering is valid), stated in DuckDB SQL.
ORDERS_WITHOUT_KEY_SQL = """
WITH p AS (SELECT DISTINCT * FROM fruit_picks),
k AS (SELECT *, fruit_name IS NOT NULL AND trim(fruit_name, ' ') <> '' AS kept FROM p)
SELECT form_id, false AS order_filled,
       arg_min_null(name_on_order, {'n': pick_no, 'i': pick_id}) AS name_on_order,
       string_agg(fruit_name || ' ', '' ORDER BY pick_no, pick_id) FILTER (WHERE kept) AS ingredients,
       max(picked_at) AS order_ts
FROM k GROUP BY form_id HAVING count(*) FILTER (WHERE kept) > 0"""
