"""Layered tables (raw, staging, marts, reports) kept as Parquet under one root.

Each table is an external catalog table ``<prefix><layer>.<name>``. A rebuild
never overwrites the files a table points at: it writes a new version folder
beside them and only then moves the table to it, so a failed write leaves the
table exactly as it was and no plan ever overwrites the files it reads.
Several tables can be written first and moved together (all or nothing).
Appends add files to the current version.

What is current is recorded in a log under the root, one file for each step, so
a later session opens the warehouse as the last one left it. The log also tells
when each version was replaced, and so when its data may go.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from collections.abc import Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor, wait

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopline.functions.clock import local_timestamp

LAYERS = ("raw", "staging", "marts", "reports")
RETENTION = dt.timedelta(days=1)

_LOG = "entry bigint, event string, layer string, name string, value string, at timestamp_ntz"


class RemovedVersionError(LookupError):
    """A version of a table that was never there or is past retention."""


def _gathered(df: DataFrame, partition: str) -> DataFrame:
    """The rows with each partition in one task, or in a few if it is large: every task writes a file for each partition it has rows of."""
    return df.hint("rebalance", F.col(partition))


class Warehouse:
    """Catalog namespaces and versioned Parquet locations for the pipeline's tables."""

    def __init__(self, spark: SparkSession, root: str, prefix: str = ""):
        self.spark = spark
        self.root = root.rstrip("/")
        self.prefix = prefix
        self._made: set[str] = set()

    @classmethod
    def open(cls, spark: SparkSession, root: str, prefix: str = "") -> Warehouse:
        """The warehouse stored under ``root``, with its tables in this session's catalog; an empty one if there is none."""
        warehouse = cls(spark, root, prefix)
        published = warehouse.log().where("event = 'published'").groupBy("layer", "name").agg(F.max_by("value", "entry").alias("path"))
        for row in published.collect():
            warehouse._point(row["layer"], row["name"], row["path"])
        return warehouse

    # names -------------------------------------------------------------
    def namespace(self, layer: str) -> str:
        return f"{self.prefix}{layer}"

    def qualified(self, layer: str, name: str) -> str:
        return f"`{self.namespace(layer)}`.`{name}`"

    def ensure_namespaces(self, layers=LAYERS) -> None:
        """Create the layer namespaces if missing."""
        for layer in layers:
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS `{self.namespace(layer)}` LOCATION '{self.root}/{layer}'"
            )

    def exists(self, layer: str, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.namespace(layer)}.{name}")

    # the log -----------------------------------------------------------
    def log(self) -> DataFrame:
        """Every recorded step: ``entry`` (ascending), ``event``, ``layer``, ``name``, ``value`` and ``at``."""
        try:
            return self.spark.read.schema(_LOG).parquet(f"{self.root}/_log")
        except AnalysisException as exc:
            if exc.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], _LOG)

    def record(self, event: str, steps: Iterable[tuple[str, str, str]], at: dt.datetime | None = None) -> None:
        """Add steps of (layer, name, value) to the log, all or none of them."""
        at = at or dt.datetime.now()
        rows = [(time.time_ns() + i, event, *step, at) for i, step in enumerate(steps)]
        self.spark.createDataFrame(rows, _LOG).coalesce(1).write.mode("append").parquet(f"{self.root}/_log")

    # reads -------------------------------------------------------------
    def table(self, layer: str, name: str) -> DataFrame:
        return self.spark.table(self.qualified(layer, name))

    def location(self, layer: str, name: str) -> str:
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.qualified(layer, name)}").where(
            "col_name = 'Location'"
        ).collect()
        return rows[0]["data_type"]

    def versions(self, layer: str, name: str) -> DataFrame:
        """Every version of a table: ``path``, ``built_at``, ``replaced_at`` (NULL for the current one) and ``readable``."""
        steps = self.log().where((F.col("layer") == layer) & (F.col("name") == name))
        removed = steps.where("event = 'removed'").select(F.col("value").alias("path"), F.lit(False).alias("readable"))
        following = Window.partitionBy("name").orderBy("entry")
        built = steps.where("event = 'published'").select(
            F.col("value").alias("path"), F.col("at").alias("built_at"), F.lead("at").over(following).alias("replaced_at"))
        return built.join(removed, "path", "left").withColumn("readable", F.coalesce("readable", F.lit(True)))

    def read_version(self, layer: str, name: str, built_at: dt.datetime) -> DataFrame:
        """The table as it was built at that time. A removed version is refused."""
        found = self.versions(layer, name).where((F.col("built_at") == local_timestamp(built_at)) & F.col("readable")).collect()
        if not found:
            raise RemovedVersionError(f"no version of {layer}.{name} from {built_at} can be read")
        return self.spark.read.parquet(found[-1]["path"])

    # writes ------------------------------------------------------------
    def _new_version_path(self, layer: str, name: str) -> str:
        stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
        return f"{self.root}/{layer}/{name}/v{stamp}-{uuid.uuid4().hex[:8]}"

    def write_aside(self, df: DataFrame, layer: str, name: str, partition_by: str | None = None) -> str:
        """Write ``df`` to a new version folder without touching the published table. A failed write leaves no files."""
        path = self._new_version_path(layer, name)
        self._made.add(path)
        df = _gathered(df, partition_by) if partition_by else df
        try:
            df.write.mode("errorifexists").parquet(path, partitionBy=partition_by)
        except Exception:
            self._delete(path)
            raise
        return path

    def _delete(self, path: str) -> bool:
        """Delete a version folder that this object made; others stay."""
        if path not in self._made:
            return False
        context = self.spark.sparkContext
        folder = context._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(context._jsc.hadoopConfiguration()).delete(folder, True)
        self._made.remove(path)
        return True

    def _point(self, layer: str, name: str, path: str) -> None:
        self.ensure_namespaces([layer])
        table = self.qualified(layer, name)
        if self.exists(layer, name) and not self._partitioned(table):
            self.spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
            self.spark.sql(f"REFRESH TABLE {table}")
            return
        self.spark.sql(f"DROP TABLE IF EXISTS {table}")  # of a partitioned table the catalog keeps each partition's folder; files stay
        self.spark.sql(f"CREATE TABLE {table} USING parquet LOCATION '{path}'")
        if self._partitioned(table):
            self.spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")

    def _partitioned(self, table: str) -> bool:
        return any(column.isPartition for column in self.spark.catalog.listColumns(table))

    def publish(self, paths: Mapping[tuple[str, str], str], at: dt.datetime | None = None) -> None:
        """Point tables at fully written version folders, in one step."""
        self.record("published", [(*key, path) for key, path in paths.items()], at)
        for key, path in paths.items():
            self._point(*key, path)

    def replace(self, df: DataFrame, layer: str, name: str, at: dt.datetime | None = None) -> DataFrame:
        """Rebuild one table from ``df``; the previous version stays until the new one is complete."""
        self.publish({(layer, name): self.write_aside(df, layer, name)}, at)
        return self.table(layer, name)

    def replace_all(self, frames: Mapping[tuple[str, str], DataFrame], partition_by: str | None = None) -> dict[tuple[str, str], DataFrame]:
        """Rebuild several tables all or nothing: every version is written before any is published.

        The writes are independent Spark jobs submitted side by side; if any
        fails, none of the tables is moved, what was written goes and the error is raised.
        """
        keys = list(frames)
        with ThreadPoolExecutor(max_workers=max(1, min(8, len(keys)))) as pool:
            futures = {key: pool.submit(self.write_aside, frames[key], *key, partition_by) for key in keys}
            wait(futures.values())
        errors = [f.exception() for f in futures.values() if f.exception() is not None]
        if errors:
            for future in futures.values():
                if future.exception() is None:
                    self._delete(future.result())
            raise errors[0]
        self.publish({key: futures[key].result() for key in keys})
        return {key: self.table(*key) for key in frames}

    def append(self, df: DataFrame, layer: str, name: str) -> None:
        """Add rows to a table, creating it on first use; earlier files are never rewritten."""
        if not self.exists(layer, name):
            self.replace(df, layer, name)
            return
        columns = self.table(layer, name).columns
        df.select(*columns).write.mode("append").insertInto(self.qualified(layer, name))
        self.spark.sql(f"REFRESH TABLE {self.qualified(layer, name)}")  # the rows may come from another session

    def replace_partitions(self, df: DataFrame, layer: str, name: str) -> None:
        """Replace those partitions of a partitioned table that ``df`` has rows for; the files of all others stay as they are."""
        table = self.qualified(layer, name)
        partition = [column.name for column in self.spark.catalog.listColumns(table) if column.isPartition]
        writer = _gathered(df.select(*self.table(layer, name).columns), partition[0]).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(*partition).parquet(self.location(layer, name))
        self.spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
        self.spark.sql(f"REFRESH TABLE {table}")

    def remove_expired(self, layer: str, name: str, now: dt.datetime | None = None, retention: dt.timedelta = RETENTION) -> list[str]:
        """Remove the versions of a table that were replaced longer ago than ``retention``; the current one always stays.

        From then on they can't be read. Files are deleted only where this object wrote them; the
        folders of versions from earlier sessions are returned, for whoever owns the storage to delete.
        """
        since = local_timestamp((now or dt.datetime.now()) - retention)
        expired = [r["path"] for r in self.versions(layer, name).where(F.col("readable") & (F.col("replaced_at") < since)).collect()]
        if expired:
            self.record("removed", [(layer, name, path) for path in expired], now)
        return [path for path in expired if not self._delete(path)]
