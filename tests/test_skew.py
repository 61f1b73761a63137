"""Hot keys: one key holding a third of the rows still gives exact results (rows built here)."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shopline.operators import events, marts, quality, staging
from shopline.tables import raw_schema

T0 = dt.datetime(2026, 1, 1)


def test_hot_order_key_keeps_its_latest_version(spark):
    rows = [("O1", f"C{i % 7}", "2026-01-01", "shipped", "card", "x", str(i % 5), T0 + dt.timedelta(minutes=i), "orders/a.csv")
            for i in range(1500)]
    rows += [(f"O{i}", "C1", "2026-01-02", "delivered", "card", "x", "0", T0, "orders/b.csv") for i in range(2, 3002)]
    raw = spark.createDataFrame(rows, raw_schema("orders_raw")).repartition(8)
    staged = staging.stg_orders(raw)
    assert staged.count() == 3001
    hot = staged.where(F.col("order_id") == "O1").first()
    assert hot["customer_id"] == f"C{1499 % 7}" and hot["discount_amount"] == Decimal(str(1499 % 5)).quantize(Decimal("0.01"))


def test_hot_customer_profile_counts_every_event(spark):
    customers = spark.createDataFrame(
        [(f"C{i}", "a", "b", "a@b.co", "x", "FR", "Gold", None, None, T0, "c.csv") for i in range(50)],
        raw_schema("customers_raw"),
    )
    payloads = [f'{{"event_id": "E{i}", "customer_id": "C0", "session_id": "S{i % 300}", "event_type": "product_view"}}'
                for i in range(3000)]
    payloads += [f'{{"event_id": "F{i}", "customer_id": "C{1 + i % 49}", "session_id": "S{i}", "event_type": "purchase"}}'
                 for i in range(6000)]
    raw = spark.createDataFrame([(p, T0, "events/e.jsonl") for p in payloads], raw_schema("events_raw")).repartition(8)
    behavior = events.customer_behavior(marts.dim_customers(staging.stg_customers(customers)), events.stg_events(raw))
    got = {r["customer_id"]: r for r in behavior.collect()}
    assert (got["C0"]["total_events"], got["C0"]["product_views"], got["C0"]["sessions"]) == (3000, 3000, 300)
    assert sum(r["purchase_events"] for r in got.values()) == 6000


@pytest.fixture()
def small_partitions(spark):
    """Partitions of a few kilobytes count as large, and no side of a join is small enough to broadcast."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def test_orders_of_a_hot_customer_are_split_over_tasks(spark, small_partitions):
    customers = staging.stg_customers(spark.createDataFrame(
        [(f"C{i}", "a", "b", "a@b.co", "x", "FR", f"S{i % 3}", None, None, T0, "c.csv") for i in range(500)], raw_schema("customers_raw")))
    ids = [("C0" if i % 2 else None if i == 0 else f"C{i % 600}") for i in range(8000)]
    orders = staging.stg_orders(spark.createDataFrame(
        [(f"O{i}", c, "2026-01-01", "shipped", "card", "x", "0", T0, "o.csv") for i, c in enumerate(ids)], raw_schema("orders_raw")).repartition(16))
    lines = staging.stg_order_items(spark.createDataFrame([("I1", "O1", "P1", "2", "3.50", T0, "i.csv")], raw_schema("order_items_raw")))

    facts = marts.fact_orders(orders, lines, customers)
    segments = {r["order_id"]: r["customer_segment"] for r in facts.collect()}
    assert segments == {f"O{i}": f"S{int(c[1:]) % 3}" if c and int(c[1:]) < 500 else None for i, c in enumerate(ids)}
    assert "skew=true" in facts._jdf.queryExecution().executedPlan().toString()

    missing = quality.ORDER_RULES[0].apply({"stg_orders": orders, "dim_customers": customers})
    assert {r["order_id"] for r in missing.collect()} == {f"O{i}" for i, c in enumerate(ids) if not c or int(c[1:]) >= 500}
    assert "skew=true" in missing._jdf.queryExecution().executedPlan().toString()
