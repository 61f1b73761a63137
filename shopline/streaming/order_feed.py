"""Change feed of appended raw orders and the streaming job that audits it.

The feed is insert-only: rows whose ``loaded_at`` is later than the moment the
feed was opened. Peeking reads the same rows in batch and consumes nothing;
only the audit job advances the feed. The job is a Structured Streaming query
over the raw orders folder with ``trigger(availableNow=True)``: it processes
every pending file once, records its progress in the checkpoint and stops, and
an idle run makes no batch. Each micro-batch overwrites its own ``batch_id``
partition of the audit table, so a batch replayed after a failure replaces its
earlier output instead of adding duplicates.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopline.functions import clean_text, net_amount, safe_date
from shopline.functions.clock import local_timestamp
from shopline.operators.staging import order_discount, stg_order_items
from shopline.session import shared_folder
from shopline.tables import raw_schema

AUDIT_COLUMNS = (
    "processed_at",
    "order_id",
    "customer_id",
    "order_date",
    "status",
    "net_order_amount",
    "stream_action",
    "stream_is_update",
)

RAW_ORDER_FIELDS = (
    "order_id",
    "customer_id",
    "order_date",
    "status",
    "payment_method",
    "shipping_city",
    "discount_amount",
)

RUN_LOG_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("task_name", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("scheduled_time", T.TimestampNTZType()),
        T.StructField("query_start_time", T.TimestampNTZType()),
        T.StructField("completed_time", T.TimestampNTZType()),
        T.StructField("batches", T.LongType()),
        T.StructField("rows_processed", T.LongType()),
        T.StructField("error_message", T.StringType()),
    ]
)


def _ts(value: dt.datetime | str) -> Column:
    return local_timestamp(value)


def change_metadata(df: DataFrame) -> DataFrame:
    """Tag rows of an insert-only feed: every change is an insert, none an update."""
    return df.withColumn("stream_action", F.lit("INSERT")).withColumn("stream_is_update", F.lit(False))


def appended_rows(raw_orders: DataFrame, opened_at: dt.datetime | str) -> DataFrame:
    """Raw order rows loaded after the feed was opened, text unchanged, with change metadata."""
    rows = raw_orders.where(F.col("loaded_at") > _ts(opened_at)).select(*RAW_ORDER_FIELDS, "loaded_at", "source_file")
    return change_metadata(rows)


def _with_file_version(raw_orders: DataFrame) -> DataFrame:
    """The rows with ``file_version``, which tells apart files of one name: their checksum where the load took one, else their load time.

    A full reload gives rows a new load time, but the same file keeps its checksum.
    """
    version = F.col("loaded_at").cast("string")
    if "file_checksum" in raw_orders.columns:
        version = F.coalesce("file_checksum", version)
    return raw_orders.withColumn("file_version", version)


def appended_with_version(raw_orders: DataFrame, opened_at: dt.datetime | str) -> DataFrame:
    """The feed's rows as the audit job takes them: with the version of their file."""
    rows = _with_file_version(raw_orders).where(F.col("loaded_at") > _ts(opened_at))
    return change_metadata(rows.select(*RAW_ORDER_FIELDS, "loaded_at", "source_file", "file_version"))


def pending_changes(raw_orders: DataFrame, opened_at: dt.datetime | str, audit: DataFrame | None) -> DataFrame:
    """Appended rows not yet consumed by the audit job; reading them consumes nothing.

    The job consumes whole files, and the audit table keeps each row's file
    and its version, so a row is pending when these have no audit row.
    """
    rows = appended_with_version(raw_orders, opened_at)
    if audit is not None:
        rows = rows.join(audit.select("source_file", "file_version").distinct(), ["source_file", "file_version"], "left_anti")
    return rows.drop("file_version").select(*RAW_ORDER_FIELDS, "loaded_at", "source_file", "stream_action", "stream_is_update")


def pending_preview(pending: DataFrame, n: int = 20) -> DataFrame:
    """First n pending rows by stored order id (padded ids first, NULL last), then load order."""
    return (
        pending.orderBy(F.asc_nulls_last("order_id"), F.asc("loaded_at"), F.asc("source_file"))
        .limit(n)
        .select("order_id", "customer_id", "order_date", "stream_action", "stream_is_update")
    )


def lines_of_orders(order_items_raw: DataFrame, order_ids: DataFrame) -> DataFrame:
    """Staged order lines whose order is one of ``order_ids`` (column ``order_id``), without staging every line.

    A line's staged row is its latest raw version, and that version carries
    the staged order id; so the lines that can end up in these orders are the
    keys with at least one raw version pointing at them. Only those keys'
    versions are deduplicated, then the winners are kept if they still point
    at these orders. The result equals staging every line and filtering.
    """
    ids = order_ids.select(F.col("order_id").alias("_order")).where(F.col("_order").isNotNull()).distinct()
    touched = (
        order_items_raw.select(clean_text("order_id").alias("_order"), clean_text("order_item_id").alias("_item"))
        .join(ids, "_order", "left_semi")
        .select("_item")
        .distinct()
    )
    versions = order_items_raw.join(
        touched, clean_text(order_items_raw["order_item_id"]).eqNullSafe(touched["_item"]), "left_semi"
    )
    staged = stg_order_items(versions)
    return staged.join(ids, staged["order_id"] == ids["_order"], "left_semi")


def audit_rows(new_orders: DataFrame, order_items_raw: DataFrame, processed_at: Column) -> DataFrame:
    """Parse each new raw order and attach its net amount from the current order lines.

    Order ids are matched as stored, untrimmed, so padded ids find no lines.
    Line totals are computed only for the orders in the batch: only the lines
    that can belong to them are staged (see ``lines_of_orders``).
    """
    gross = (
        lines_of_orders(order_items_raw, new_orders.select("order_id"))
        .groupBy("order_id")
        .agg(F.sum(F.coalesce(F.col("gross_item_amount"), F.lit(0))).alias("gross_order_amount"))
    )
    joined = new_orders.join(gross, "order_id", "left")
    return joined.select(
        processed_at.alias("processed_at"),
        "order_id",
        "customer_id",
        safe_date(clean_text("order_date")).alias("order_date"),
        F.lower(F.trim(F.col("status"))).alias("status"),
        # An amount beyond decimal(12,2) becomes NULL rather than failing the stream.
        net_amount(F.col("gross_order_amount"), order_discount(F.col("discount_amount")))
        .try_cast("decimal(12,2)")
        .alias("net_order_amount"),
        F.col("stream_action"),
        F.col("stream_is_update"),
        "loaded_at",
        "source_file",
        "file_version",
    )


@dataclass
class RunResult:
    state: str
    batches: int
    rows: int


class OrderAuditJob:
    """The new-order audit as a run-once streaming job.

    ``raw_orders_dir`` is the raw orders table's folder; ``order_items`` gives
    the current raw order lines and is called inside every micro-batch, so
    lines loaded after the job was defined are seen. Progress lives in
    ``checkpoint_dir``; audit rows go to ``audit_dir`` partitioned by batch;
    each run appends its outcome to ``run_log_dir``.
    """

    task_name = "AUDIT_INCOMING_ORDERS"

    def __init__(
        self,
        spark: SparkSession,
        raw_orders_dir: str,
        order_items: Callable[[], DataFrame],
        work_dir: str,
        opened_at: dt.datetime | str,
    ):
        self.spark = spark
        self.raw_orders_dir = raw_orders_dir
        self.order_items = order_items
        self.opened_at = opened_at
        self.checkpoint_dir = f"{work_dir}/checkpoint"
        self.audit_dir = f"{work_dir}/audit"
        self.run_log_dir = f"{work_dir}/run_log"
        self._batch_ids: list[int] = []

    def _source(self) -> DataFrame:
        schema = raw_schema("orders_raw").add("file_checksum", "string")  # null where the table has none
        stream = self.spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(self.raw_orders_dir)
        return appended_with_version(stream, self.opened_at)

    def _write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Audit a batch's orders, but for files that earlier batches have audited, which come again after a full reload."""
        now = dt.datetime.now().replace(microsecond=0)
        audit = self.audit()
        if audit is not None:
            shared_folder(self.spark)
            done = audit.where(F.col("batch_id") != batch_id).select("source_file", "file_version").distinct().checkpoint()
            batch = batch.join(done, ["source_file", "file_version"], "left_anti").select(*batch.columns)
        # The batch is read twice (its rows and its order ids); keep it rather than rescan the files.
        batch = batch.persist()
        try:
            rows = audit_rows(batch, self.order_items(), _ts(now)).withColumn("batch_id", F.lit(batch_id))
            (
                rows.write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("batch_id")
                .parquet(self.audit_dir)
            )
        finally:
            batch.unpersist()
        self._batch_ids.append(batch_id)

    def run_once(self) -> RunResult:
        """Process every pending row once, then stop; log the run's outcome."""
        scheduled = dt.datetime.now().replace(microsecond=0)
        self._batch_ids = []
        state, error = "SUCCEEDED", None
        try:
            query = (
                self._source()
                .writeStream.foreachBatch(self._write_batch)
                .option("checkpointLocation", self.checkpoint_dir)
                .trigger(availableNow=True)
                .start()
            )
            query.awaitTermination()
            if not self._batch_ids:
                state = "SKIPPED"
        except Exception as exc:
            state, error = "FAILED", str(exc)
        finished = dt.datetime.now()
        rows = 0
        if self._batch_ids:
            # Only this run's batch partitions are counted, however long the audit grows.
            audit = self.audit()
            rows = audit.where(F.col("batch_id").isin(self._batch_ids)).count() if audit is not None else 0
        self._log(scheduled, finished, state, rows, error)
        if state == "FAILED":
            raise RuntimeError(f"order audit run failed: {error}")
        return RunResult(state, len(self._batch_ids), rows)

    def _log(self, scheduled, finished, state, rows, error) -> None:
        record = [(uuid.uuid4().hex, self.task_name, state, scheduled, scheduled, finished, len(self._batch_ids), rows, error)]
        self.spark.createDataFrame(record, RUN_LOG_SCHEMA).write.mode("append").parquet(self.run_log_dir)

    def audit(self) -> DataFrame | None:
        """The audit table with its lineage columns, or None while it is missing or has no rows; other errors are raised."""
        try:
            return self.spark.read.parquet(self.audit_dir)
        except AnalysisException as exc:
            if exc.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                return None
            raise

    def audit_table(self) -> DataFrame:
        """The audit table as reported: one row per audited raw order."""
        audit = self.audit()
        if audit is None:
            return self.spark.createDataFrame([], _audit_schema())
        return audit.select(*AUDIT_COLUMNS)

    def run_log(self) -> DataFrame:
        return self.spark.read.schema(RUN_LOG_SCHEMA).parquet(self.run_log_dir)

    def pending(self, raw_orders: DataFrame) -> DataFrame:
        return pending_changes(raw_orders, self.opened_at, self.audit())


def _audit_schema() -> T.StructType:
    return T.StructType(
        [
            T.StructField("processed_at", T.TimestampNTZType()),
            T.StructField("order_id", T.StringType()),
            T.StructField("customer_id", T.StringType()),
            T.StructField("order_date", T.DateType()),
            T.StructField("status", T.StringType()),
            T.StructField("net_order_amount", T.DecimalType(12, 2)),
            T.StructField("stream_action", T.StringType()),
            T.StructField("stream_is_update", T.BooleanType()),
        ]
    )
