"""Snapshots, recorded deletes and recovery of earlier table states.

A snapshot is an independent copy of a table. Deletes never rewrite it: each
delete appends the matching keys to a deletion log ``(key, operation_id,
deleted_at)``. The current state is the copy anti-joined with the whole log;
the state just before operation ``n`` is the copy anti-joined with the
deletions of earlier operations. Purging folds deletions older than the
retention period into a new version of the copy and records the last purged
operation, after which earlier states can no longer be read.

The key must be unique in the copy (the staging dedup guarantees it for the
marts); a NULL key is matched null-safely, so it can be deleted too.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopline.functions.clock import local_timestamp
from shopline.warehouse import Warehouse

DELETIONS_SUFFIX = "__deletions"
PURGES_SUFFIX = "__purges"
DEFAULT_RETENTION = dt.timedelta(days=1)


class PurgedStateError(RuntimeError):
    """The requested past state is older than the retention period and was purged."""


def _time(value: dt.datetime | str | None) -> dt.datetime:
    if value is None:
        return dt.datetime.now().replace(microsecond=0)
    if isinstance(value, str):
        return dt.datetime.fromisoformat(value)
    return value


class Snapshot:
    """A copied table in a warehouse, with its deletion log and purge record."""

    def __init__(self, warehouse: Warehouse, layer: str, name: str, key: str):
        self.wh = warehouse
        self.layer = layer
        self.name = name
        self.key = key

    # tables ----------------------------------------------------------------
    def base(self) -> DataFrame:
        return self.wh.table(self.layer, self.name)

    def deletions(self) -> DataFrame:
        if not self.wh.exists(self.layer, self.name + DELETIONS_SUFFIX):
            return self.base().sparkSession.createDataFrame([], self._deletion_schema())
        return self.wh.table(self.layer, self.name + DELETIONS_SUFFIX)

    def _deletion_schema(self) -> T.StructType:
        key_type = self.base().schema[self.key].dataType
        return T.StructType(
            [
                T.StructField("_key", key_type),
                T.StructField("operation_id", T.LongType()),
                T.StructField("deleted_at", T.TimestampNTZType()),
            ]
        )

    def purged_through(self) -> int | None:
        """Highest purged operation id, or None if nothing was purged."""
        if not self.wh.exists(self.layer, self.name + PURGES_SUFFIX):
            return None
        row = self.wh.table(self.layer, self.name + PURGES_SUFFIX).agg(F.max("operation_id")).first()
        return row[0]

    def _without(self, deletions: DataFrame) -> DataFrame:
        base = self.base()
        keys = deletions.select("_key").distinct()
        return base.join(keys, base[self.key].eqNullSafe(keys["_key"]), "left_anti")

    # operations ------------------------------------------------------------
    @classmethod
    def create(cls, warehouse: Warehouse, source: DataFrame, layer: str, name: str, key: str) -> Snapshot:
        """Copy ``source`` into a separate table; later changes to either never reach the other."""
        warehouse.replace(source, layer, name)
        return cls(warehouse, layer, name, key)

    def current(self) -> DataFrame:
        """The rows not deleted."""
        return self._without(self.deletions())

    def delete_where(self, predicate: Column, operation_id: int, deleted_at: dt.datetime | str | None = None) -> int:
        """Delete the current rows where ``predicate`` is true, under ``operation_id``.

        Rows where the predicate is NULL stay. Returns the number of rows deleted.
        """
        when = _time(deleted_at)
        keys = self.current().where(F.coalesce(predicate, F.lit(False))).select(
            F.col(self.key).alias("_key"),
            F.lit(operation_id).cast("bigint").alias("operation_id"),
            local_timestamp(when).alias("deleted_at"),
        )
        self.wh.append(keys, self.layer, self.name + DELETIONS_SUFFIX)
        return self.deletions().where(F.col("operation_id") == operation_id).count()

    def read_before(self, operation_id: int) -> DataFrame:
        """The table as it was just before operation ``operation_id``."""
        purged = self.purged_through()
        if purged is not None and operation_id <= purged:
            raise PurgedStateError(
                f"{self.name} before operation {operation_id} is past retention (purged through {purged})"
            )
        return self._without(self.deletions().where(F.col("operation_id") < operation_id))

    def restore_before(self, operation_id: int, target: str) -> DataFrame:
        """Write the state before ``operation_id`` as a new table; this snapshot keeps its rows."""
        return self.wh.replace(self.read_before(operation_id), self.layer, target)

    def purge_expired(self, now: dt.datetime | str | None = None, retention: dt.timedelta = DEFAULT_RETENTION) -> int:
        """Make deletions older than ``retention`` permanent. Returns the number of rows purged."""
        cutoff = _time(now) - retention
        deletions = self.deletions()
        expired = deletions.where(F.col("deleted_at") < local_timestamp(cutoff))
        last = expired.agg(F.max("operation_id")).first()[0]
        if last is None:
            return 0
        # Whole operations only: an operation is purged when its deletes all expired.
        expired = deletions.where(F.col("operation_id") <= last)
        purged_rows = expired.count()
        kept = deletions.where(F.col("operation_id") > last)
        new_base = self.base().join(
            expired.select("_key").distinct(), self.base()[self.key].eqNullSafe(F.col("_key")), "left_anti"
        )
        record = self.base().sparkSession.createDataFrame(
            [(int(last), _time(now))], "operation_id bigint, purged_at timestamp_ntz"
        )
        purges = (self.layer, self.name + PURGES_SUFFIX)
        if self.wh.exists(*purges):
            record = self.wh.table(*purges).unionByName(record)
        # In one step with the record, so that no state past retention is ever read from a table that was purged.
        self.wh.replace_all(
            {
                (self.layer, self.name): new_base,
                (self.layer, self.name + DELETIONS_SUFFIX): kept,
                purges: record,
            }
        )
        return purged_rows

    def stored(self) -> DataFrame:
        """The copy's stored rows (current state only after a purge has folded deletes in)."""
        return self.base()
