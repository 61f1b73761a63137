"""The order feed and its audit job over a folder of raw tables.

The feed opens at a fixed moment; rows loaded later are its changes. The audit
job streams the raw orders table of a warehouse, so the given raw orders are
first published there (the job needs a table folder it can watch).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopline.functions.clock import as_datetime
from shopline.plans.pipeline import new_warehouse
from shopline.streaming.order_feed import OrderAuditJob, appended_rows, pending_preview
from shopline.tables import RawTables
from shopline.warehouse import Warehouse

# The moment the order feed was opened.
FEED_OPENED_AT = "2026-04-01 12:00:00"


def appended_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw orders appended after the feed opened, with change metadata."""
    return appended_rows(RawTables(spark, source_dir).orders, FEED_OPENED_AT)


def pending_order_preview(spark: SparkSession, source_dir: str) -> DataFrame:
    """First twenty pending raw orders by order id, before any audit run; consumes nothing."""
    return pending_preview(appended_rows(RawTables(spark, source_dir).orders, FEED_OPENED_AT), 20)


def open_order_feed(warehouse: Warehouse, opened_at: dt.datetime | str | None = None) -> None:
    """Record in the warehouse that rows loaded after this moment are the order feed's changes."""
    warehouse.record("feed opened", [("raw", "orders_raw", as_datetime(opened_at).isoformat(sep=" "))])


def audit_job_for(warehouse: Warehouse, opened_at: str | None = None) -> OrderAuditJob:
    """The audit job over a warehouse's raw orders, reading its current raw order lines per batch.

    The feed is open since ``opened_at``, or else since the moment recorded in the warehouse.
    """
    spark = warehouse.spark
    if opened_at is None:
        opened_at = warehouse.log().where("event = 'feed opened'").agg(F.max_by("value", "entry")).first()[0]
        if opened_at is None:
            raise LookupError(f"no order feed was opened in the warehouse under {warehouse.root}")
    return OrderAuditJob(
        spark,
        warehouse.location("raw", "orders_raw"),
        lambda: warehouse.table("raw", "order_items_raw"),
        f"{warehouse.root}/jobs/order_audit",
        opened_at,
    )


def _warehouse_with_raw_orders(spark: SparkSession, source_dir: str) -> Warehouse:
    raw = RawTables(spark, source_dir)
    wh = new_warehouse(spark, "order-feed")
    wh.replace_all({("raw", "orders_raw"): raw.orders, ("raw", "order_items_raw"): raw.order_items})
    return wh


def order_increment_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the audit job once over the raw orders and return the audit table."""
    wh = _warehouse_with_raw_orders(spark, source_dir)
    job = audit_job_for(wh, FEED_OPENED_AT)
    job.run_once()
    return job.audit_table()


def pending_order_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pending rows seen by two peeks, then after one audit run."""
    wh = _warehouse_with_raw_orders(spark, source_dir)
    job = audit_job_for(wh, FEED_OPENED_AT)
    raw_orders = wh.table("raw", "orders_raw")
    first = job.pending(raw_orders).count()
    second = job.pending(raw_orders).count()
    job.run_once()
    after = job.pending(wh.table("raw", "orders_raw")).count()
    return spark.createDataFrame(
        [("first_peek", first), ("second_peek", second), ("after_run", after)], "probe string, pending_rows bigint"
    )


def order_audit_run_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """Outcome of each run of the audit job: one run that consumes the feed, then an idle run.

    The second run finds nothing pending, makes no micro-batch and is logged
    as skipped; the log is the job's own record, oldest run first.
    """
    wh = _warehouse_with_raw_orders(spark, source_dir)
    job = audit_job_for(wh, FEED_OPENED_AT)
    job.run_once()
    job.run_once()
    return job.run_log().orderBy(F.asc("completed_time"))
