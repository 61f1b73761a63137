"""The order audit stream and snapshot recovery, on small tables built here (made up for the test)."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shopline.operators.history import PurgedStateError, Snapshot
from shopline.plans.pipeline import new_warehouse
from shopline.streaming.order_feed import OrderAuditJob, appended_rows, appended_with_version, pending_preview
from shopline.tables import raw_schema
from shopline.warehouse import Warehouse

OPENED = dt.datetime(2026, 4, 1, 12, 0)
OLD = dt.datetime(2026, 4, 1, 1, 0)
NEW = dt.datetime(2026, 4, 2, 3, 0)


def seeded(spark):
    wh = new_warehouse(spark, "test")
    orders = spark.createDataFrame(
        [
            ("O1", "C1", "2026-03-30", "Delivered ", "card", "x", "1.00", OLD, "orders/a.csv"),
            ("O2", "C1", "2026-04-01", " Shipped", "card", "x", "2.00", NEW, "orders_incremental/b.csv"),
            ("O2", "C1", "2026-04-01", " Shipped", "card", "x", "2.00", NEW, "orders_incremental/b.csv"),
            (" O3", "C2", "n/a", "processing", "card", "x", "bad", NEW, "orders_incremental/b.csv"),
        ],
        raw_schema("orders_raw"),
    )
    items = spark.createDataFrame(
        [("I1", "O2", "P1", "2", "5.00", NEW, "i.csv"), ("I2", "O3", "P1", "1", "4.00", NEW, "i.csv")],
        raw_schema("order_items_raw"),
    )
    wh.replace_all({("raw", "orders_raw"): orders, ("raw", "order_items_raw"): items})
    job = OrderAuditJob(
        spark,
        wh.location("raw", "orders_raw"),
        lambda: wh.table("raw", "order_items_raw"),
        f"{wh.root}/jobs/audit",
        OPENED,
    )
    return wh, job


def test_feed_peeks_consume_nothing_and_the_run_consumes_all(spark):
    wh, job = seeded(spark)
    raw = wh.table("raw", "orders_raw")
    assert appended_rows(raw, OPENED).count() == 3
    assert job.pending(raw).count() == 3 and job.pending(raw).count() == 3
    preview = [r["order_id"] for r in pending_preview(job.pending(raw)).collect()]
    assert preview == [" O3", "O2", "O2"]
    result = job.run_once()
    assert result.state == "SUCCEEDED" and result.rows == 3
    assert job.pending(wh.table("raw", "orders_raw")).count() == 0
    audit = sorted(job.audit_table().collect(), key=lambda r: r["order_id"])
    assert [r["order_id"] for r in audit] == [" O3", "O2", "O2"]
    assert audit[0]["net_order_amount"] == Decimal("0.00") and audit[0]["order_date"] is None
    assert audit[1]["net_order_amount"] == Decimal("8.00") and audit[1]["status"] == "shipped"
    assert audit[1]["order_date"] == dt.date(2026, 4, 1) and audit[1]["stream_action"] == "INSERT"
    assert audit[1]["stream_is_update"] is False


def test_idle_rerun_writes_nothing_and_new_files_are_picked_up(spark):
    wh, job = seeded(spark)
    job.run_once()
    assert job.run_once().state == "SKIPPED"
    assert job.audit_table().count() == 3
    more = spark.createDataFrame(
        [("O4", "C1", "2026-04-03", "shipped", "card", "x", "0", NEW + dt.timedelta(days=1), "orders_incremental/c.csv")],
        raw_schema("orders_raw"),
    )
    wh.append(more, "raw", "orders_raw")
    assert job.pending(wh.table("raw", "orders_raw")).count() == 1
    job.run_once()
    assert job.audit_table().count() == 4
    states = [r["state"] for r in job.run_log().orderBy("completed_time").collect()]
    assert states == ["SUCCEEDED", "SKIPPED", "SUCCEEDED"]


def test_first_run_without_new_orders_audits_nothing(spark):
    wh, job = seeded(spark)
    job.opened_at = NEW + dt.timedelta(days=9)
    assert job.run_once().rows == 0
    assert job.audit_table().count() == 0


def test_replayed_batch_overwrites_its_partition(spark):
    wh, job = seeded(spark)
    job.run_once()
    first_batch = spark.read.parquet(job.audit_dir).where(F.col("batch_id") == 0).count()
    source = appended_with_version(wh.table("raw", "orders_raw"), OPENED)
    job._write_batch(source, 0)
    assert job.audit_table().count() == first_batch == 3


def snapshot_of(spark):
    wh = new_warehouse(spark, "test")
    fact = spark.createDataFrame(
        [("O1", "cancelled"), ("O2", "delivered"), ("O3", None), (None, "cancelled")], "order_id string, status string"
    )
    return Snapshot.create(wh, fact, "marts", "orders_clone", "order_id"), fact


def test_delete_read_before_and_restore(spark):
    snap, fact = snapshot_of(spark)
    deleted_at = dt.datetime(2026, 4, 9, 9, 0)
    assert snap.delete_where(F.col("status") == "cancelled", 1, deleted_at) == 2
    assert sorted(r["order_id"] for r in snap.current().collect()) == ["O2", "O3"]
    assert sorted(map(tuple, snap.read_before(1).collect()), key=str) == sorted(map(tuple, fact.collect()), key=str)
    restored = snap.restore_before(1, "orders_restored")
    assert restored.count() == 4 and snap.current().count() == 2
    assert snap.purge_expired(now=deleted_at + dt.timedelta(hours=23)) == 0
    assert snap.read_before(1).count() == 4
    assert snap.purge_expired(now=deleted_at + dt.timedelta(hours=25)) == 2
    assert sorted(r["order_id"] for r in snap.stored().collect()) == ["O2", "O3"]
    with pytest.raises(PurgedStateError):
        snap.read_before(1)


def test_a_purge_lost_on_the_way_is_whole_or_not_there(spark, monkeypatch):
    snap, _ = snapshot_of(spark)
    deleted_at = dt.datetime(2026, 4, 9, 9, 0)
    snap.delete_where(F.col("status") == "cancelled", 1, deleted_at)

    def lost(*_):
        raise RuntimeError("lost")

    for step, purged in (("record", False), ("_point", True)):  # before and after the step that counts
        with monkeypatch.context() as patch:
            patch.setattr(Warehouse, step, lost)
            with pytest.raises(RuntimeError, match="lost"):
                snap.purge_expired(now=deleted_at + dt.timedelta(days=2))
        later = Snapshot(Warehouse.open(spark, snap.wh.root, f"{snap.wh.prefix}{step.strip('_')}_"), snap.layer, snap.name, snap.key)
        assert later.current().count() == 2
        if purged:
            with pytest.raises(PurgedStateError):
                later.read_before(1)
        else:
            assert later.read_before(1).count() == 4


def test_lines_of_orders_equals_staging_everything(spark, data_dir):
    from shopline.operators.staging import stg_order_items
    from shopline.streaming.order_feed import lines_of_orders

    for folder in ("sf0.001", "odd"):
        items = spark.read.parquet(f"{data_dir}/{folder}/order_items_raw.parquet")
        orders = spark.read.parquet(f"{data_dir}/{folder}/orders_raw.parquet").select("order_id").orderBy("order_id").limit(40)
        ids = orders.union(spark.createDataFrame([(None,)], "order_id string"))
        staged = stg_order_items(items)
        expected = staged.join(ids.where("order_id is not null"), "order_id", "left_semi").select(*staged.columns)
        got = lines_of_orders(items, ids)
        assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
