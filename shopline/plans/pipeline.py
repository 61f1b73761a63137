"""Jobs that write tables: marts, the sandbox copy of the marts, and the full pipeline run.

Tables go to a ``Warehouse`` under the cluster's shared work folder. Marts are
rebuilt all or nothing: the four tables are written to new version folders
and published together, so a rebuild replaces and never appends.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopline.operators import quality, staging
from shopline.operators.staging_views import publish_staging_views
from shopline.plans.models import QUALITY_INPUTS, RetailModels
from shopline.plans.reports import models as raw_models
from shopline.session import new_work_folder, shared_folder
from shopline.tables import RAW_TABLES
from shopline.warehouse import Warehouse

MART_NAMES = ("dim_customers", "dim_products", "fact_order_items", "fact_orders")

REPORT_NAMES = (
    "revenue_by_day",
    "product_revenue",
    "customer_segment_kpis",
    "average_order_value",
    "customer_behavior",
    "order_quality_issues",
    "customer_quality_issues",
    "quality_summary",
)


def new_warehouse(spark: SparkSession, purpose: str) -> Warehouse:
    """A fresh warehouse under the shared work folder, with its own catalog namespaces."""
    root = new_work_folder(spark, purpose)
    return Warehouse(spark, root, prefix=f"w{uuid.uuid4().hex[:8]}_")


def open_warehouse(spark: SparkSession, folder: str) -> Warehouse:
    """The warehouse stored in a folder, as earlier sessions left it; a new one if the folder has none.

    Its catalog namespaces start with the folder's name. If it has raw tables, the staging models are published over them.
    """
    name = re.sub(r"[^0-9a-z]+", "_", folder.rstrip("/").rsplit("/", 1)[-1].lower())
    warehouse = Warehouse.open(spark, folder, prefix=f"{name}_")
    if all(warehouse.exists("raw", table) for table in staging.KEY_OF):
        publish_staging(warehouse)
    return warehouse


def publish_staging(warehouse: Warehouse) -> None:
    """Publish the staging models as views in the warehouse's staging namespace. They follow every later load."""
    warehouse.ensure_namespaces(["staging"])
    publish_staging_views(warehouse.spark, warehouse.namespace("staging"), {t: warehouse.qualified("raw", t) for t in staging.KEY_OF})


def stored_issue_counts(warehouse: Warehouse) -> DataFrame:
    """Issues per quality rule, over the published staging models and the marts as last built."""
    inputs = {name: warehouse.table("staging" if name.startswith("stg_") else "marts", name) for name in QUALITY_INPUTS}
    return quality.issue_counts(inputs)


def raw_tables_of(warehouse: Warehouse) -> dict[str, DataFrame]:
    return {name: warehouse.table("raw", name) for name in RAW_TABLES}


def count_rows(frames: Mapping[str, DataFrame], name_column: str = "table_name") -> DataFrame:
    return staging.row_counts(frames, name_column)


def build_marts(warehouse: Warehouse, m: RetailModels) -> dict[str, DataFrame]:
    """Rebuild the four marts from the models, all or nothing; returns the stored tables."""
    written = warehouse.replace_all({("marts", name): getattr(m, name) for name in MART_NAMES})
    return {name: written[("marts", name)] for name in MART_NAMES}


def stored_models(warehouse: Warehouse, raw: Mapping[str, DataFrame]) -> RetailModels:
    """Models whose marts are read from the warehouse, as the KPI reports read them."""
    stored = {name: warehouse.table("marts", name) for name in MART_NAMES if warehouse.exists("marts", name)}
    return RetailModels(raw, stored)


def _write_one_mart(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    wh = open_warehouse(spark, f"{shared_folder(spark)}/shopline-marts")
    mart = wh.replace(getattr(raw_models(spark, source_dir), name), "marts", name)
    wh.remove_expired("marts", name)
    return mart


def dim_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the customer dimension, replacing any previous one, and read it back."""
    return _write_one_mart(spark, source_dir, "dim_customers")


def dim_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the product dimension, inactive products included, and read it back."""
    return _write_one_mart(spark, source_dir, "dim_products")


def fact_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the order line fact and read it back."""
    return _write_one_mart(spark, source_dir, "fact_order_items")


def fact_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the order fact and read it back."""
    return _write_one_mart(spark, source_dir, "fact_orders")


def refresh_marts_in(warehouse: Warehouse, raw: Mapping[str, DataFrame]) -> DataFrame:
    """Rebuild the marts from the raw tables as they are now; rows written per mart."""
    written = build_marts(warehouse, RetailModels(raw))
    return count_rows(written)


def refresh_marts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the four marts from the raw tables and report their row counts."""
    wh = new_warehouse(spark, "refresh")
    m = raw_models(spark, source_dir)
    return refresh_marts_in(wh, m.raw)


def snapshot_marts_layer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Copy every mart into a sandbox namespace, count each copy, then drop the sandbox.

    The counts are taken before the drop (four numbers reach the driver); the
    sandbox's tables are managed by the catalog, so dropping the namespace
    removes their files, while the marts keep theirs.
    """
    wh = new_warehouse(spark, "sandbox")
    marts = build_marts(wh, raw_models(spark, source_dir))
    sandbox = wh.namespace("sandbox")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{sandbox}` LOCATION '{wh.root}/sandbox'")
    try:
        for name, df in marts.items():
            df.write.mode("overwrite").saveAsTable(f"`{sandbox}`.`{name}`")
        counts = count_rows({name: spark.table(f"`{sandbox}`.`{name}`") for name in marts}).collect()
    finally:
        spark.sql(f"DROP DATABASE IF EXISTS `{sandbox}` CASCADE")
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def run_pipeline(warehouse: Warehouse, raw: Mapping[str, DataFrame]) -> DataFrame:
    """Staging, marts and reports from the raw tables: layer, table_name and row_count per table.

    Staging models are computed once (checkpointed to the shared folder) and
    registered as views; marts are written all or nothing from them; each
    report is written as a table of the reports layer from the stored marts,
    so a rerun over the same raw tables replaces every table with the same rows.
    """
    m = RetailModels(raw, reuse=True).prepare("stg_customers", "stg_products", "stg_orders", "stg_order_items")
    staged = {**m.staging_models(), "stg_events": m.stg_events, "stg_event_items": m.stg_event_items}
    warehouse.ensure_namespaces()
    staging.publish_views(warehouse.spark, staged, namespaces=())
    stored = m.with_stored_marts(build_marts(warehouse, m))
    reports = {
        "revenue_by_day": stored.revenue_by_day,
        "product_revenue": stored.product_revenue,
        "customer_segment_kpis": stored.customer_segment_kpis,
        "average_order_value": stored.average_order_value,
        "customer_behavior": stored.customer_behavior,
        "order_quality_issues": stored.order_quality_issues(),
        "customer_quality_issues": stored.customer_quality_issues(),
        "quality_summary": stored.quality_summary(),
    }
    warehouse.replace_all({("reports", name): df for name, df in reports.items()})
    layers = {
        "raw": {name: raw[name] for name in RAW_TABLES},
        "staging": staged,
        "marts": {name: warehouse.table("marts", name) for name in MART_NAMES},
        "reports": {name: warehouse.table("reports", name) for name in REPORT_NAMES},
    }
    parts = []
    for layer, frames in layers.items():
        counted = count_rows(frames).select(F.lit(layer).alias("layer"), "table_name", "row_count")
        parts.append(counted)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def load_impact_row(warehouse: Warehouse, raw: Mapping[str, DataFrame], phase: str) -> DataFrame:
    """Order counts and completed revenue of the stored marts, tagged with a phase.

    One row: raw_orders, staged_orders, completed_orders, revenue and
    average_order_value, each from a single aggregate.
    """
    m = stored_models(warehouse, raw)
    raw_orders = raw["orders_raw"].agg(F.count(F.lit(1)).alias("raw_orders"))
    staged = m.stg_orders.agg(F.count(F.lit(1)).alias("staged_orders"))
    overall = m.average_order_value
    tagged = [
        df.withColumn("phase", F.lit(phase)) for df in (raw_orders, staged, overall)
    ]
    return (
        tagged[0]
        .join(tagged[1], "phase")
        .join(tagged[2], "phase")
        .select("phase", "raw_orders", "staged_orders", "completed_orders", "revenue", "average_order_value")
    )
