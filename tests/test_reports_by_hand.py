"""Reports over a few rows whose results are worked out by hand. All rows are made up for the test."""

import datetime as dt
from decimal import Decimal as D

from shopline.operators import events, kpis, marts, usage
from shopline.plans import pipeline
from shopline.tables import raw_schema

T = dt.datetime(2026, 4, 9, 6, 0)


def at(day, hour=0):
    return dt.datetime(2026, 4, day, hour)


def test_lines_keep_their_price_and_take_the_products_names(spark):
    lines = spark.createDataFrame(
        [("I1", "O1", "P1", D(2), D("3.50"), D("7.00")), ("I2", "O1", "P9", D(1), D(1), D(1)), ("I3", None, None, None, None, None)],
        "order_item_id string, order_id string, product_id string, quantity decimal(38,0), unit_price decimal(10,2), gross_item_amount decimal(38,2)")
    products = spark.createDataFrame([("P1", "Lamp", "Home", "Lux", D("9.99")), (None, "Nameless", "x", "y", D(1))],
                                     "product_id string, product_name string, category string, brand string, unit_price decimal(10,2)")
    found = sorted(tuple(r) for r in marts.fact_order_items(lines, products).collect())
    assert found == [("I1", "O1", "P1", D(2), D("3.50"), D("7.00"), "Home", "Lux", "Lamp"),
                     ("I2", "O1", "P9", D(1), D("1.00"), D("1.00"), None, None, None),
                     ("I3", None, None, None, None, None, None, None, None)]


def test_products_rank_by_revenue_with_ties_and_missing_amounts(spark):
    sold = [("A", 5, 1), ("A", 5, 1), ("B", 10, 3), ("C", 7, None), ("D", None, 2), ("D", None, 1), ("E", 1, 1), ("E", None, 1), (None, 99, 9)]
    lines = spark.createDataFrame([(p, p and f"name {p}", "c", "b", a if a is None else D(a), q if q is None else D(q)) for p, a, q in sold],
                                  "product_id string, product_name string, category string, brand string, gross_item_amount decimal(38,2), quantity decimal(38,0)")
    ranked = kpis.product_revenue(lines)
    found = {r["product_id"]: (r["revenue"], r["units_sold"], r["revenue_rank"]) for r in ranked.collect()}
    assert found == {"D": (None, D(3), 1), "A": (D(10), D(2), 2), "B": (D(10), D(3), 2), "C": (D(7), None, 4), "E": (D(1), D(2), 5)}
    assert [r["product_id"] for r in kpis.top_products(ranked, 3).collect()] == ["D", "A", "B"]


def test_segments_count_customers_once_and_completed_orders_only(spark):
    orders = spark.createDataFrame(
        [("Gold", "C1", "shipped", D(10)), ("Gold", "C1", "on_hold", D(5)), ("Gold", "C2", "delivered", D("0.01")), ("Gold", "C3", "cancelled", D(99)),
         ("Gold", "C4", None, D(99)), (None, None, "shipped", D(3)), (None, "C9", "processing", D(0)), ("Silver", "C5", "returned", D(1))],
        "customer_segment string, customer_id string, status string, net_order_amount decimal(38,2)")
    found = {tuple(r) for r in kpis.customer_segment_kpis(orders).collect()}
    assert found == {("Gold", 2, 3, D("15.01"), D("5.003333")), ("Unknown", 1, 2, D("3.00"), D("1.500000"))}


def test_the_first_days_come_in_order_and_the_missing_date_last(spark):
    daily = spark.createDataFrame([(dt.date(2026, 1, 3), 1), (None, 2), (dt.date(2025, 12, 31), 3), (dt.date(2026, 1, 1), 4)], "order_date date, order_count long")
    assert [r["order_count"] for r in kpis.first_revenue_days(daily, 3).collect()] == [3, 4, 1]
    assert [r["order_count"] for r in kpis.first_revenue_days(daily).collect()] == [3, 4, 1, 2]


def test_earliest_events_and_first_items(spark):
    rows = [("E2", at(1), "b"), ("E1", at(1), "a"), ("E0", None, "a"), (None, at(1), "a"), ("E3", at(1, 1), "a"), ("E2", at(1), "a")]
    staged = spark.createDataFrame([(e, t, "C1", "page_view", "phone", None, s, s) for e, t, s in rows],
                                   "event_id string, event_timestamp timestamp_ntz, customer_id string, event_type string, device string, utm_source string, "
                                   "campaign string, source_file string")
    first = events.earliest_events(staged, 5)
    assert [(r["event_id"], r["campaign"]) for r in first.collect()] == [("E1", "a"), ("E2", "a"), ("E2", "b"), (None, "a"), ("E3", "a")]
    assert first.columns == ["event_id", "event_timestamp", "customer_id", "event_type", "device", "utm_source", "campaign"]
    items = spark.createDataFrame([("E2", 0), (None, 0), ("E1", 10), ("E1", 2)], "event_id string, item_index long")
    assert [tuple(r) for r in events.first_event_items(items, 3).collect()] == [("E1", 2), ("E1", 10), ("E2", 0)]


def test_the_latest_runs_of_a_task_show_every_attempt(spark):
    runs = [(1, 1, "audit", at(1), "FAILED"), (1, 2, "audit", at(1), "SUCCEEDED"), (2, 1, "audit", at(2), "SKIPPED"), (3, 1, "other", at(3), "SUCCEEDED"),
            (4, 1, "audit", at(4), "SCHEDULED")]
    table = spark.createDataFrame([(*r, None, None, None, None) for r in runs],
                                  "run_id long, attempt_number int, task_name string, scheduled_time timestamp_ntz, state string, query_start_time timestamp_ntz, "
                                  "completed_time timestamp_ntz, error_code string, error_message string")
    assert [(r["run_id"], r["attempt_number"]) for r in usage.task_run_history(table, "audit", 3).collect()] == [(4, 1), (2, 1), (1, 2)]


def test_the_marts_copies_are_counted_and_dropped(spark, scratch):
    rows = {
        "customers_raw": [("C1", "Ann", "Lee", "ann@shop.test", "Lyon", "FR", "Gold", "2024-01-01", "yes"), (" C1 ", "Ann", "Li", None, None, None, None, None, None)],
        "products_raw": [("P1", "s", "Lamp", "Home", "Lux", "7.25", "true")],
        "orders_raw": [("O1", "C1", "2026-01-01", "shipped", "card", "Lyon", "0"), ("O2", "C9", "n/a", "shipped", "card", "Lyon", None), ("O2", "C9", "n/a", "on_hold", "card", "Lyon", None)],
        "order_items_raw": [("I1", "O1", "P1", "1", "7.25"), ("I2", "O1", "P1", "2", "7.25"), ("I3", "O7", "P1", "1", "1")],
    }
    for table, made_up in rows.items():
        spark.createDataFrame([(*r, T, "made/up.csv") for r in made_up], raw_schema(table)).write.parquet(f"{scratch}/{table}.parquet")
    namespaces = {d.name for d in spark.catalog.listDatabases()}
    found = {r["table_name"]: r["row_count"] for r in pipeline.snapshot_marts_layer(spark, scratch).collect()}
    assert found == {"dim_customers": 1, "dim_products": 1, "fact_order_items": 3, "fact_orders": 2}
    new = {d.name for d in spark.catalog.listDatabases()} - namespaces
    assert not any(name.endswith("sandbox") for name in new)
    (layer,) = (name for name in new if name.endswith("marts"))
    assert spark.table(f"{layer}.fact_orders").count() == 2
