"""Usage reports over the warehouse's own history tables.

The query log, the hourly metering and the task run log are read as tables.
Filters on user, warehouse, task and time reach the Parquet scan; reports that
keep only the newest rows end in a top-k, so only those rows reach the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopline.functions.clock import local_timestamp


def _ts(value: dt.datetime | str):
    return local_timestamp(value)


def query_history(
    query_log: DataFrame,
    user: str,
    warehouse: str,
    now: dt.datetime | str,
    hours: int = 8,
    n: int = 50,
) -> DataFrame:
    """One user's queries on one warehouse that ended in the last ``hours``, newest start first.

    The log holds a query once while running and again once finished, and
    overlapping exports repeat rows. Every query is first reduced to its latest
    row, over all users and warehouses, and only that row is looked at. Queries
    without any row that would pass are left out before that, so few rows are sorted.
    """
    now_ts = _ts(now)
    start = F.timestamp_add("HOUR", F.lit(-hours), now_ts)
    wanted = (
        (F.col("user_name") == user)
        & (F.col("warehouse_name") == warehouse)
        & (F.col("end_time") >= start)
        & (F.col("end_time") <= now_ts)
    )
    reported = [
        "start_time",
        "query_type",
        "execution_status",
        "warehouse_name",
        "total_elapsed_time",
        "bytes_scanned",
        "rows_produced",
        "query_text",
    ]
    possible = query_log.where(wanted).select("query_id").distinct()
    latest = Window.partitionBy("query_id").orderBy(F.desc_nulls_last("end_time"), *[F.asc_nulls_first(c) for c in ("user_name", *reported)])
    one_per_query = (
        query_log.select("query_id", "end_time", "user_name", *reported)
        .join(possible, "query_id", "left_semi")
        .withColumn("_row", F.row_number().over(latest))
        .where((F.col("_row") == 1) & wanted)
    )
    return (
        one_per_query.orderBy(F.desc_nulls_last("start_time"), F.asc_nulls_last("query_id"))
        .limit(n)
        .select(
            "start_time",
            "query_type",
            "execution_status",
            "warehouse_name",
            (F.col("total_elapsed_time").cast("decimal(20,0)") / F.lit(1000)).cast("decimal(20,3)").alias("elapsed_seconds"),
            "bytes_scanned",
            "rows_produced",
            "query_text",
        )
    )


def compute_usage(metering: DataFrame, warehouse: str, now: dt.datetime | str, days: int = 2) -> DataFrame:
    """Hourly credits of one warehouse that started in the last ``days``, newest first."""
    now_ts = _ts(now)
    start = F.timestamp_add("DAY", F.lit(-days), now_ts)
    return (
        metering.where(
            (F.col("warehouse_name") == warehouse) & (F.col("start_time") >= start) & (F.col("start_time") <= now_ts)
        )
        .select(
            "start_time",
            "end_time",
            "warehouse_name",
            "credits_used",
            "credits_used_compute",
            "credits_used_cloud_services",
        )
        .orderBy(F.desc("start_time"))
    )


def task_run_history(task_runs: DataFrame, task: str, n: int = 10) -> DataFrame:
    """The latest n runs of one task, every attempt a row, newest scheduled first."""
    return (
        task_runs.where(F.col("task_name") == task)
        .orderBy(F.desc("scheduled_time"), F.desc("attempt_number"), F.desc("run_id"))
        .limit(n)
        .select(
            "run_id",
            "attempt_number",
            "task_name",
            "state",
            "scheduled_time",
            "query_start_time",
            "completed_time",
            "error_code",
            "error_message",
        )
    )


def heaviest_queries(query_log: DataFrame, n: int = 10) -> DataFrame:
    """The n queries that scanned the most bytes, each query once.

    A query logged while running and again when finished is reduced to its
    finished row (the latest end time; a still-running query keeps its only
    row), exact repeats collapsing; ties are broken by query id.
    """
    reported = ["user_name", "warehouse_name", "query_type", "execution_status", "start_time",
                "total_elapsed_time", "bytes_scanned"]
    latest = Window.partitionBy("query_id").orderBy(
        F.desc_nulls_last("end_time"), *[F.asc_nulls_first(c) for c in reported]
    )
    one_per_query = (
        query_log.select("query_id", "end_time", *reported)
        .withColumn("_row", F.row_number().over(latest))
        .where(F.col("_row") == 1)
    )
    return (
        one_per_query.orderBy(F.desc("bytes_scanned"), F.asc_nulls_last("query_id"))
        .limit(n)
        .select(
            "query_id",
            "user_name",
            "warehouse_name",
            "query_type",
            "execution_status",
            "start_time",
            (F.col("total_elapsed_time").cast("decimal(20,0)") / F.lit(1000)).cast("decimal(20,3)").alias("elapsed_seconds"),
            "bytes_scanned",
        )
    )


def _hours(start: str, end: str) -> Column:
    """The full hours that a span of time touches."""
    first, last = F.date_trunc("hour", start), F.date_trunc("hour", end)
    return F.explode(F.sequence(first.cast("timestamp_ntz"), last.cast("timestamp_ntz"), F.expr("interval 1 hour"))).alias("hour")


def credits_by_user(query_log: DataFrame, metering: DataFrame) -> DataFrame:
    """Each warehouse's credits, shared among the users whose queries ran when they were used.

    The credits of a metered span go to the queries that ran on the warehouse
    within it, in proportion to their time there; a span without any goes to
    the NULL user. A query counts once, by its row with the latest end, and not at all while it has none.

    Both sides are cut into hours and joined on warehouse and hour, so a query
    meets only the spans it can overlap, not the whole history.
    """
    queries = query_log.groupBy("query_id").agg(
        F.max(F.struct("end_time", "start_time", "warehouse_name", "user_name")).alias("latest")
    )
    queries = queries.where("latest.end_time > latest.start_time").select(
        "query_id", "latest.warehouse_name", "latest.user_name", F.col("latest.start_time").alias("began"), F.col("latest.end_time").alias("ended")
    )
    span = ["warehouse_name", "start_time", "end_time"]
    metered = metering.groupBy(*span).agg(F.max("credits_used").alias("credits_used"))  # rows of one span are copies
    ran = queries.select("*", _hours("began", "ended")).join(metered.select(*span, _hours("start_time", "end_time")), ["warehouse_name", "hour"])
    overlap = F.timestamp_diff(
        "MICROSECOND",
        F.greatest("began", "start_time", "hour"),
        F.least("ended", "end_time", F.timestamp_add("HOUR", F.lit(1), F.col("hour"))),
    )
    ran = ran.withColumn("time", overlap).where("time > 0")
    by_user = ran.groupBy(*span, "user_name").agg(F.sum("time").alias("time"))
    total = by_user.groupBy(*span).agg(F.sum("time").alias("total"))
    shares = metered.join(total, span, "left").join(by_user, span, "left").select(
        "warehouse_name", "user_name", (F.col("credits_used") * F.coalesce(F.col("time") / F.col("total"), F.lit(1.0))).alias("credits")
    )
    counts = ran.groupBy("warehouse_name", "user_name").agg(F.count_distinct("query_id").alias("queries"))
    credits = shares.groupBy("warehouse_name", "user_name").agg(F.sum("credits").alias("credits"))
    return credits.join(counts, ["warehouse_name", "user_name"], "left").select(
        "warehouse_name", "user_name", F.coalesce("queries", F.lit(0)).cast("bigint").alias("queries"), "credits"
    )
