"""A warehouse over several sessions: its record, past versions, the ledger of loaded files and the order feed.

Every file and row here is made up for the test.
"""

import datetime as dt
import os
import shutil

import pytest
from pyspark.sql import functions as F
from shopline.plans.pipeline import new_warehouse
from shopline.warehouse import Warehouse

DAY = dt.timedelta(days=1)


def reopened(warehouse: Warehouse, name: str) -> Warehouse:
    """The warehouse as a later session sees it; of the earlier one only the folder is used."""
    return Warehouse.open(warehouse.spark.newSession(), warehouse.root, prefix=f"{warehouse.prefix}{name}_")


def files_under(root: str) -> list[str]:
    return [os.path.join(d, f) for d, _, names in os.walk(root.removeprefix("file:")) for f in names if f.endswith(".parquet")]


def test_a_later_session_finds_the_current_tables(spark):
    first = new_warehouse(spark, "test")
    first.replace(spark.range(3), "marts", "numbers")
    first.replace(spark.range(5), "marts", "numbers")
    second = reopened(first, "b")
    assert second.table("marts", "numbers").count() == 5
    second.append(second.spark.range(2), "marts", "numbers")
    assert reopened(first, "c").table("marts", "numbers").count() == 7
    assert not Warehouse.open(spark, f"{first.root}/nothing", "empty_").exists("marts", "numbers")


def test_a_failed_rebuild_leaves_no_files(spark):
    wh = new_warehouse(spark, "test")
    wh.replace(spark.range(3), "marts", "good")
    before = files_under(wh.root)
    bad = spark.range(3).select(F.raise_error(F.lit("made to fail")).cast("int").alias("id"))
    with pytest.raises(Exception, match="made to fail"):
        wh.replace_all({("marts", "good"): spark.range(9), ("marts", "bad"): bad})
    assert files_under(wh.root) == before and wh.table("marts", "good").count() == 3
