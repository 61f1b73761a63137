"""Updated marts equal rebuilt ones, and only partitions with changes are written. The altered rows are made up for the test."""

import os

import pytest
from pyspark.sql import functions as F

from shopline.operators import staging
from shopline.plans import mart_updates
from shopline.plans.mart_updates import MART_KEYS, MartUpdate, build_updatable_marts
from shopline.plans.models import RetailModels
from shopline.plans.pipeline import new_warehouse

THROUGH = "2026-04-01 12:00:00"


def files_of(wh, name):
    root = wh.location("marts", name).removeprefix("file:")
    return {os.path.join(d, f) for d, _, files in os.walk(root) for f in files if f.endswith(".parquet")}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_updated_marts_equal_a_full_rebuild(spark, data_dir, folder, monkeypatch):
    raw = {t: spark.read.parquet(f"{data_dir}/{folder}/{t}.parquet") for t in staging.KEY_OF}
    wh = new_warehouse(spark, "test")
    wh.replace_all({("raw", t): rows for t, rows in raw.items()})
    build_updatable_marts(wh, THROUGH, range_chars=2)
    before = {name: wh.table("marts", name).collect() for name in MART_KEYS}

    # the first run is lost before it reaches the orders
    apply = MartUpdate._apply

    def lost(self, name, computed):
        if name == "fact_orders":
            raise RuntimeError("lost")
        return apply(self, name, computed)

    monkeypatch.setattr(MartUpdate, "_apply", lost)
    with pytest.raises(RuntimeError, match="lost"):
        MartUpdate(wh).run()
    monkeypatch.undo()
    report = {r["table_name"]: r for r in MartUpdate(wh).run().collect()}

    models = RetailModels({t: wh.table("raw", t) for t in staging.KEY_OF})
    for name, key in MART_KEYS.items():
        expected, found = getattr(models, name), wh.table("marts", name).drop("key_range")
        assert found.exceptAll(expected).count() == 0 and expected.exceptAll(found).count() == 0
    old = {r["order_id"]: r for r in before["fact_orders"]}
    now = {r["order_id"]: r for r in wh.table("marts", "fact_orders").collect()}
    assert report["fact_orders"]["rows_added"] == len(now) - len(old)
    assert report["fact_orders"]["rows_changed"] == sum(old[k] != now[k] for k in old)

    files = {name: files_of(wh, name) for name in MART_KEYS}
    again = MartUpdate(wh).run().collect()
    assert all(r["rows_added"] == r["rows_changed"] == 0 for r in again) and {name: files_of(wh, name) for name in MART_KEYS} == files


def test_partitions_without_changes_keep_their_files(spark, data_dir):
    raw = {t: spark.read.parquet(f"{data_dir}/sf0.001/{t}.parquet") for t in staging.KEY_OF}
    wh = new_warehouse(spark, "test")
    wh.replace_all({("raw", t): rows for t, rows in raw.items()})
    build_updatable_marts(wh, range_chars=1)
    files = {name: files_of(wh, name) for name in MART_KEYS}
    order = raw["orders_raw"].where("order_id like 'O%'").limit(1)
    later = order.withColumn("status", F.lit("made up")).withColumn("loaded_at", F.lit("2026-05-01 00:00:00").cast("timestamp_ntz"))
    wh.append(later, "raw", "orders_raw")
    report = {r["table_name"]: (r["rows_added"], r["rows_changed"]) for r in MartUpdate(wh).run().collect()}
    assert report == {"dim_customers": (0, 0), "dim_products": (0, 0), "fact_order_items": (0, 0), "fact_orders": (0, 1)}
    kept = files["fact_orders"] & files_of(wh, "fact_orders")
    assert len(kept) > 10 and len({os.path.dirname(f) for f in files["fact_orders"] - kept}) == 1
    assert all(files_of(wh, name) == files[name] for name in ("dim_customers", "dim_products", "fact_order_items"))


def test_partitions_are_few_and_written_by_one_task_each(spark, data_dir, monkeypatch):
    monkeypatch.setattr(mart_updates, "MAX_RANGES", 12)
    monkeypatch.setattr(mart_updates, "RANGE_CHARS", (1, 2, 3))
    wh = new_warehouse(spark, "test")
    wh.replace_all({("raw", t): spark.read.parquet(f"{data_dir}/sf0.001/{t}.parquet") for t in staging.KEY_OF})
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # small tables in several tasks, as large ones are
    try:
        build_updatable_marts(wh, THROUGH)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    for name in MART_KEYS:
        ranges = wh.table("marts", name).select("key_range").distinct().count()
        assert ranges <= 12 and len(files_of(wh, name)) == ranges
