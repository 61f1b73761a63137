"""Staging models: typed, cleaned and deduplicated views of the raw CSV tables.

Each model trims text, maps null tokens to NULL, parses types leniently and
keeps the latest row per cleaned key (latest ``loaded_at``, then greatest
``source_file``). The latest-row filter is a ``row_number`` window whose limit
Spark pushes below the shuffle (a partial top-1 per key on every map task), so
a key holding a large share of the rows is cut down before it is exchanged.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopline.functions import (
    AMOUNT,
    MONEY,
    clean_text,
    is_valid_email,
    parse_money,
    parse_quantity,
    safe_boolean,
    safe_date,
    title_case,
)

KEY_OF = {
    "customers_raw": "customer_id",
    "products_raw": "product_id",
    "orders_raw": "order_id",
    "order_items_raw": "order_item_id",
}

def latest_by_key(df: DataFrame, key: Column, key_name: str = "_key") -> DataFrame:
    """One row per value of ``key``: newest ``loaded_at``, then greatest ``source_file``.

    All NULL keys form one group. Rows still tied are ordered by their other
    columns, so the same row wins on every run and every task retry.
    """
    others = [F.asc_nulls_first(c) for c in df.columns if c not in ("loaded_at", "source_file")]
    window = Window.partitionBy(key_name).orderBy(F.desc("loaded_at"), F.desc("source_file"), *others)
    return (
        df.withColumn(key_name, key)
        .withColumn("_row", F.row_number().over(window))
        .where(F.col("_row") == 1)
        .drop("_row")
    )


def _dedup(raw: DataFrame, key: str) -> DataFrame:
    return latest_by_key(raw, clean_text(key))


def stg_customers(raw: DataFrame) -> DataFrame:
    """Customers: title-cased names and city, lower-cased email, parsed date and flag."""
    d = _dedup(raw, "customer_id")
    email = F.lower(clean_text("email"))
    return d.select(
        F.col("_key").alias("customer_id"),
        title_case(clean_text("first_name")).alias("first_name"),
        title_case(clean_text("last_name")).alias("last_name"),
        email.alias("email"),
        title_case(clean_text("city")).alias("city"),
        F.upper(clean_text("country")).alias("country"),
        clean_text("segment").alias("customer_segment"),
        safe_date(clean_text("signup_date")).alias("signup_date"),
        safe_boolean(clean_text("marketing_opt_in")).alias("marketing_opt_in"),
        is_valid_email(email).alias("is_valid_email"),
        "loaded_at",
        "source_file",
    )


def stg_products(raw: DataFrame) -> DataFrame:
    """Products: upper-cased SKU, parsed price and active flag; inactive products stay."""
    d = _dedup(raw, "product_id")
    return d.select(
        F.col("_key").alias("product_id"),
        F.upper(clean_text("sku")).alias("sku"),
        clean_text("product_name").alias("product_name"),
        clean_text("category").alias("category"),
        clean_text("brand").alias("brand"),
        parse_money(clean_text("unit_price")).alias("unit_price"),
        safe_boolean(clean_text("active_flag")).alias("active_flag"),
        "loaded_at",
        "source_file",
    )


def order_discount(c: Column) -> Column:
    """Discount amount as money; missing or unreadable text means no discount."""
    return F.coalesce(parse_money(clean_text(c)), F.lit(0).cast(MONEY)).cast(MONEY)


def stg_orders(raw: DataFrame) -> DataFrame:
    """Orders: latest version per order, lower-cased status and payment method."""
    d = _dedup(raw, "order_id")
    return d.select(
        F.col("_key").alias("order_id"),
        clean_text("customer_id").alias("customer_id"),
        safe_date(clean_text("order_date")).alias("order_date"),
        F.lower(clean_text("status")).alias("status"),
        F.lower(clean_text("payment_method")).alias("payment_method"),
        title_case(clean_text("shipping_city")).alias("shipping_city"),
        order_discount(F.col("discount_amount")).alias("discount_amount"),
        "loaded_at",
        "source_file",
    )


def line_amount(quantity: Column, unit_price: Column) -> Column:
    """Quantity times price as decimal(38,2); NULL when either is NULL."""
    return F.try_multiply(quantity, unit_price).cast(AMOUNT)


def stg_order_items(raw: DataFrame) -> DataFrame:
    """Order lines: parsed quantity and price and their product as the gross amount."""
    d = _dedup(raw, "order_item_id")
    quantity = parse_quantity(clean_text("quantity"))
    unit_price = parse_money(clean_text("unit_price"))
    return d.select(
        F.col("_key").alias("order_item_id"),
        clean_text("order_id").alias("order_id"),
        clean_text("product_id").alias("product_id"),
        quantity.alias("quantity"),
        unit_price.alias("unit_price"),
        line_amount(quantity, unit_price).alias("gross_item_amount"),
        "loaded_at",
        "source_file",
    )


def publish_views(spark: SparkSession, models: Mapping[str, DataFrame], namespaces=("raw", "staging", "marts")) -> None:
    """Create the layer namespaces and expose each model by name for ad hoc SQL.

    Views over file tables keep the file listing they were made with, so
    re-publish after every load.
    """
    for ns in namespaces:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{ns}`")
    for name, df in models.items():
        df.createOrReplaceTempView(name)


def row_counts(frames: Mapping[str, DataFrame], name_column: str) -> DataFrame:
    """One row per frame, ``name_column`` and ``row_count``, sorted by name.

    The counts are one distributed aggregate per frame, stacked with
    ``unionByName``; nothing but the final counts reaches the driver.
    """
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias(name_column), "row_count")
        for name, df in sorted(frames.items())
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy(name_column)


def superseded_rows(raw: DataFrame, table_name: str, key: str) -> DataFrame:
    """Raw rows that staging discards: 'STALE' below a newer row, 'TIE' among equal winners.

    Versions are counted per (cleaned key, loaded_at, source_file) with a
    partial aggregate, the top version of each key is found by a second
    aggregate, and raw rows are joined back to their key's top version. No
    group is gathered into one task: a hot key is pre-aggregated map-side and
    the join back is a plain equi-join that adaptive execution can split.
    """
    rows = raw.select(
        clean_text(key).alias("_key"),
        F.col(key).alias("raw_key"),
        "loaded_at",
        "source_file",
    )
    versions = rows.groupBy("_key", "loaded_at", "source_file").agg(F.count(F.lit(1)).alias("_n"))
    top = versions.groupBy("_key").agg(
        F.max(F.struct("loaded_at", "source_file", "_n")).alias("_top")
    )
    joined = rows.join(top, rows["_key"].eqNullSafe(top["_key"]), "inner").drop(top["_key"])
    is_top = (F.col("loaded_at") == F.col("_top.loaded_at")) & (
        F.col("source_file") == F.col("_top.source_file")
    )
    reason = F.when(~is_top, F.lit("STALE")).when(F.col("_top._n") > 1, F.lit("TIE"))
    return (
        joined.select(
            F.lit(table_name).alias("table_name"),
            "raw_key",
            "loaded_at",
            "source_file",
            reason.alias("reason"),
        )
        .where(F.col("reason").isNotNull())
    )


def all_superseded_rows(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Superseded rows of the four raw CSV tables, stacked."""
    parts = [superseded_rows(raw[t], t, k) for t, k in KEY_OF.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
