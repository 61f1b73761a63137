"""Query and compute history derived from Spark's own event logs.

Spark writes one JSON event per line for every application when
``spark.eventLog.enabled`` is set (uncompressed, or rolled into
``eventlog_v2_*`` folders). These functions turn those events into tables
shaped like the warehouse's query log and hourly metering, so the usage
reports (``query_history``, ``compute_usage``) run unchanged on the
pipeline's own Spark runs: one query per SQL execution, bytes and rows from
the task metrics of its jobs, compute time from task run times.

Events are read with an explicit schema of the few fields used; every join is
keyed by the log file (one application) as well as by its id, so logs of many
applications can be read together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SQL_START = "org.apache.spark.sql.execution.ui.SparkListenerSQLExecutionStart"
SQL_END = "org.apache.spark.sql.execution.ui.SparkListenerSQLExecutionEnd"

_METRICS = T.StructType(
    [
        T.StructField("Executor Run Time", T.LongType()),
        T.StructField("Executor Deserialize Time", T.LongType()),
        T.StructField("Result Serialization Time", T.LongType()),
        T.StructField(
            "Input Metrics",
            T.StructType([T.StructField("Bytes Read", T.LongType()), T.StructField("Records Read", T.LongType())]),
        ),
        T.StructField(
            "Output Metrics",
            T.StructType([T.StructField("Bytes Written", T.LongType()), T.StructField("Records Written", T.LongType())]),
        ),
    ]
)

EVENT_LOG_SCHEMA = T.StructType(
    [
        T.StructField("Event", T.StringType()),
        T.StructField("App Name", T.StringType()),
        T.StructField("User", T.StringType()),
        T.StructField("executionId", T.LongType()),
        T.StructField("description", T.StringType()),
        T.StructField("time", T.LongType()),
        T.StructField("errorMessage", T.StringType()),
        T.StructField("Job ID", T.LongType()),
        T.StructField("Stage IDs", T.ArrayType(T.LongType())),
        T.StructField("Properties", T.MapType(T.StringType(), T.StringType())),
        T.StructField("Stage ID", T.LongType()),
        T.StructField(
            "Task Info",
            T.StructType([T.StructField("Launch Time", T.LongType()), T.StructField("Finish Time", T.LongType())]),
        ),
        T.StructField("Task Metrics", _METRICS),
    ]
)


def read_event_logs(spark: SparkSession, paths: Sequence[str] | str) -> DataFrame:
    """Events of one or more Spark event logs (files or folders), with the log they came from."""
    reader = spark.read.schema(EVENT_LOG_SCHEMA).option("recursiveFileLookup", "true")
    events = reader.json(paths if isinstance(paths, str) else list(paths))
    # A rolled log is a folder of event files; the folder names the application.
    log = F.regexp_replace(F.col("_metadata.file_path"), r"/events_[0-9]+_[^/]*$", "")
    return events.withColumn("log", log)


def _ms_to_ts(c: Column) -> Column:
    """Epoch milliseconds to a local timestamp in the session time zone."""
    return F.timestamp_millis(c).cast("timestamp_ntz")


def query_log_from_events(events: DataFrame) -> DataFrame:
    """One query-log row per SQL execution.

    Columns follow the warehouse's query log: query_id (log and execution
    id), user_name, warehouse_name (the application name), query_type,
    execution_status (SUCCESS, FAILED_WITH_ERROR, or RUNNING without an end),
    error_message, start_time, end_time, total_elapsed_time (ms),
    bytes_scanned and rows_produced (summed task input bytes and output
    records of the execution's jobs) and query_text (the job description).
    """
    apps = events.where(F.col("Event") == "SparkListenerApplicationStart").select(
        "log", F.col("User").alias("user_name"), F.col("App Name").alias("warehouse_name")
    )
    starts = events.where(F.col("Event") == SQL_START).select(
        "log", "executionId", F.col("description").alias("query_text"), F.col("time").alias("start_ms")
    )
    ends = events.where(F.col("Event") == SQL_END).select(
        "log", "executionId", F.col("time").alias("end_ms"), F.col("errorMessage").alias("error_message")
    )
    stages = events.where(F.col("Event") == "SparkListenerJobStart").select(
        "log",
        F.col("Properties").getItem("spark.sql.execution.id").cast("bigint").alias("executionId"),
        F.explode("Stage IDs").alias("stage_id"),
    ).where(F.col("executionId").isNotNull())
    tasks = events.where(F.col("Event") == "SparkListenerTaskEnd").select(
        "log",
        F.col("Stage ID").alias("stage_id"),
        F.col("Task Metrics.Input Metrics.Bytes Read").alias("bytes_read"),
        F.col("Task Metrics.Output Metrics.Records Written").alias("records_written"),
    )
    # Task metrics are summed per stage first, so the join to executions sees one row per stage.
    per_stage = tasks.groupBy("log", "stage_id").agg(
        F.sum("bytes_read").alias("bytes_read"), F.sum("records_written").alias("records_written")
    )
    per_execution = (
        stages.join(per_stage, ["log", "stage_id"], "left")
        .groupBy("log", "executionId")
        .agg(
            F.coalesce(F.sum("bytes_read"), F.lit(0)).alias("bytes_scanned"),
            F.coalesce(F.sum("records_written"), F.lit(0)).alias("rows_produced"),
        )
    )
    # Full join: an execution that failed while it was being planned may log only its end.
    joined = (
        starts.join(ends, ["log", "executionId"], "full")
        .join(per_execution, ["log", "executionId"], "left")
        .join(apps, "log", "left")
    )
    failed = F.col("error_message").isNotNull() & (F.col("error_message") != "")
    status = (
        F.when(F.col("end_ms").isNull(), F.lit("RUNNING"))
        .when(failed, F.lit("FAILED_WITH_ERROR"))
        .otherwise(F.lit("SUCCESS"))
    )
    first_word = F.upper(F.regexp_extract(F.ltrim(F.coalesce(F.col("query_text"), F.lit(""))), r"^(\w+)", 1))
    return joined.select(
        F.concat_ws(":", F.col("log"), F.col("executionId").cast("string")).alias("query_id"),
        "user_name",
        "warehouse_name",
        F.when(first_word.isin("SELECT", "INSERT", "CREATE", "DELETE", "UPDATE", "MERGE", "SHOW", "DROP", "ALTER"),
               first_word).otherwise(F.lit("SPARK_JOB")).alias("query_type"),
        status.alias("execution_status"),
        F.when(failed, F.col("error_message")).alias("error_message"),
        _ms_to_ts(F.col("start_ms")).alias("start_time"),
        _ms_to_ts(F.col("end_ms")).alias("end_time"),
        (F.col("end_ms") - F.col("start_ms")).alias("total_elapsed_time"),
        F.coalesce(F.col("bytes_scanned"), F.lit(0)).cast("bigint").alias("bytes_scanned"),
        F.coalesce(F.col("rows_produced"), F.lit(0)).cast("bigint").alias("rows_produced"),
        F.coalesce(F.col("query_text"), F.lit("")).alias("query_text"),
    )


def hourly_compute_from_events(events: DataFrame) -> DataFrame:
    """Hourly compute per application, shaped like warehouse metering.

    Task time replaces credits: ``credits_used_compute`` is executor run
    hours, ``credits_used_cloud_services`` the hours spent deserialising tasks
    and serialising results, and ``credits_used`` their sum. A task counts in
    the hour it was launched; hours without tasks have no row.
    """
    apps = events.where(F.col("Event") == "SparkListenerApplicationStart").select(
        "log", F.col("App Name").alias("warehouse_name")
    )
    tasks = events.where(F.col("Event") == "SparkListenerTaskEnd").select(
        "log",
        F.date_trunc("hour", _ms_to_ts(F.col("Task Info.Launch Time"))).alias("start_time"),
        (F.coalesce(F.col("Task Metrics.Executor Run Time"), F.lit(0)) / 3.6e6).alias("compute"),
        (
            (
                F.coalesce(F.col("Task Metrics.Executor Deserialize Time"), F.lit(0))
                + F.coalesce(F.col("Task Metrics.Result Serialization Time"), F.lit(0))
            )
            / 3.6e6
        ).alias("service"),
    )
    hourly = tasks.groupBy("log", "start_time").agg(
        F.sum("compute").alias("credits_used_compute"), F.sum("service").alias("credits_used_cloud_services")
    )
    return hourly.join(apps, "log", "left").select(
        F.col("start_time").cast("timestamp_ntz").alias("start_time"),
        F.timestamp_add("HOUR", F.lit(1), F.col("start_time")).cast("timestamp_ntz").alias("end_time"),
        F.lit(None).cast("bigint").alias("warehouse_id"),
        "warehouse_name",
        (F.col("credits_used_compute") + F.col("credits_used_cloud_services")).alias("credits_used"),
        "credits_used_compute",
        "credits_used_cloud_services",
    )
