"""Recovery drill on a copy of the order fact: copy, delete, read the past, restore, purge.

The copy lives in a fresh warehouse; the order fact it was taken from is
written once and never touched by the drill.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopline.operators.history import Snapshot
from shopline.plans.pipeline import new_warehouse
from shopline.plans.reports import models as raw_models
from shopline.warehouse import Warehouse

DELETE_OPERATION = 1
# When the drill's delete happens; purges are measured from it.
DELETE_TIME = dt.datetime(2026, 4, 9, 9, 0, 0)


class OrderRecoveryDrill:
    """The order fact, its snapshot and the drill's steps, in one warehouse."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.wh: Warehouse = new_warehouse(spark, "recovery")
        self.fact = self.wh.replace(raw_models(spark, source_dir).fact_orders, "marts", "fact_orders")
        self.snapshot: Snapshot | None = None

    def copy(self) -> Snapshot:
        self.snapshot = Snapshot.create(self.wh, self.wh.table("marts", "fact_orders"), "marts", "fact_orders_clone", "order_id")
        return self.snapshot

    def delete_cancelled(self) -> int:
        return self.snapshot.delete_where(F.col("status") == "cancelled", DELETE_OPERATION, DELETE_TIME)


def snapshot_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Copy of the order fact as a separate table."""
    drill = OrderRecoveryDrill(spark, source_dir)
    return drill.copy().current()


def delete_cancelled_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """The snapshot after deleting its cancelled orders under operation 1."""
    drill = OrderRecoveryDrill(spark, source_dir)
    drill.copy()
    drill.delete_cancelled()
    return drill.snapshot.current()


def read_before_delete(spark: SparkSession, source_dir: str) -> DataFrame:
    """The snapshot as it was just before the delete."""
    drill = OrderRecoveryDrill(spark, source_dir)
    drill.copy()
    drill.delete_cancelled()
    return drill.snapshot.read_before(DELETE_OPERATION)


def restore_before_delete(spark: SparkSession, source_dir: str) -> DataFrame:
    """The pre-delete state written as a new table."""
    drill = OrderRecoveryDrill(spark, source_dir)
    drill.copy()
    drill.delete_cancelled()
    return drill.snapshot.restore_before(DELETE_OPERATION, "fact_orders_restored")


def time_travel_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts of the whole drill: before, after, the past state and the restored table."""
    drill = OrderRecoveryDrill(spark, source_dir)
    snap = drill.copy()
    before = snap.current().count()
    drill.delete_cancelled()
    after = snap.current().count()
    past = snap.read_before(DELETE_OPERATION).count()
    restored = snap.restore_before(DELETE_OPERATION, "fact_orders_restored").count()
    return spark.createDataFrame(
        [(before, after, past, restored)],
        "rows_before_delete bigint, rows_after_delete bigint, rows_before_using_history bigint, restored_rows bigint",
    )


def purge_expired_deletions(spark: SparkSession, source_dir: str) -> DataFrame:
    """The snapshot's stored rows after deletions past the one-day retention were purged."""
    drill = OrderRecoveryDrill(spark, source_dir)
    snap = drill.copy()
    drill.delete_cancelled()
    snap.purge_expired(now=DELETE_TIME + dt.timedelta(hours=25), retention=dt.timedelta(days=1))
    return snap.stored()
