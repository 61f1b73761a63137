import datetime as dt
from decimal import Decimal

from hypothesis import given, settings
from pyspark.sql import functions as F
from hypothesis import strategies as st

from shopline.operators import kpis, usage
from shopline.plans import reports

NOW = "2026-04-08 16:00:00"


def test_query_history_prefers_finished_rows_and_limits(spark):
    start = dt.datetime(2026, 4, 8, 10, 0)
    rows = [
        ("q1", "ETL", "WH", "SUCCESS", start, start + dt.timedelta(seconds=2), 1500),
        ("q1", "ETL", "WH", "RUNNING", start, None, 0),
        ("q1", "ETL", "WH", "SUCCESS", start, start + dt.timedelta(seconds=2), 1500),
        ("q2", "ETL", "WH", "RUNNING", start, None, 0),
        ("q3", "ETL", "OTHER", "SUCCESS", start, start, 1),
        ("q4", "ETL", "WH", "FAILED_WITH_ERROR", start - dt.timedelta(hours=9), start - dt.timedelta(hours=9), 1),
        ("q5", "ETL", "WH", "SUCCESS", start + dt.timedelta(hours=1), start + dt.timedelta(hours=1), 2),
    ]
    log = spark.createDataFrame(
        [(q, u, w, s, st_, en, el, 10, 5, "select 1", "SELECT") for q, u, w, s, st_, en, el in rows],
        "query_id string, user_name string, warehouse_name string, execution_status string, start_time timestamp_ntz, "
        "end_time timestamp_ntz, total_elapsed_time long, bytes_scanned long, rows_produced long, query_text string, "
        "query_type string",
    )
    got = usage.query_history(log, "ETL", "WH", NOW, hours=8, n=50).collect()
    assert [(r["execution_status"], r["elapsed_seconds"]) for r in got] == [
        ("SUCCESS", Decimal("0.002")),
        ("SUCCESS", Decimal("1.500")),
    ]
    assert len(usage.query_history(log, "ETL", "WH", NOW, n=1).collect()) == 1


def query_rows(spark, rows):
    """A query log of (query, user, warehouse, start, end), made up for the test."""
    return spark.createDataFrame(
        [(*r, "SUCCESS", 10, 10, 5, "select 1", "SELECT") for r in rows],
        "query_id string, user_name string, warehouse_name string, start_time timestamp_ntz, end_time timestamp_ntz, execution_status string, "
        "total_elapsed_time long, bytes_scanned long, rows_produced long, query_text string, query_type string")


def test_a_query_counts_by_its_latest_row_alone(spark):
    at = lambda h: dt.datetime(2026, 4, 8, h)
    log = query_rows(spark, [("late", "ETL", "WH", at(10), at(11)), ("late", "ETL", "WH", at(10), at(17)),
                             ("moved", "ETL", "WH", at(10), at(11)), ("moved", "BOB", "WH", at(10), at(12)), ("fine", "ETL", "WH", at(9), at(12))])
    assert [r["start_time"] for r in usage.query_history(log, "ETL", "WH", NOW).collect()] == [at(9)]


def test_credits_are_shared_by_running_time(spark):
    at = lambda h, m=0: dt.datetime(2026, 4, 8, h, m)
    log = query_rows(spark, [("long", "ann", "WH", at(9, 30), at(11, 15)), ("long", "ann", "WH", at(9, 30), None), ("half", "bob", "WH", at(10), at(10, 30)),
                             ("half", "bob", "WH", at(10), at(10, 30)), ("instant", "eve", "WH", at(9), at(9)), ("open", "eve", "WH", at(9), None),
                             ("elsewhere", "bob", None, at(9), at(10)), ("unmetered", "eve", "WH", at(20), at(21))])
    metering = spark.createDataFrame([(at(h), at(h + 1), w, c) for h, w, c in [(9, "WH", 1.0), (10, "WH", 3.0), (11, "WH", 4.0), (12, "WH", 5.0), (9, "B", 0.0)]],
                                     "start_time timestamp_ntz, end_time timestamp_ntz, warehouse_name string, credits_used double")
    found = {(r["warehouse_name"], r["user_name"]): (r["queries"], round(r["credits"], 9)) for r in usage.credits_by_user(log, metering).collect()}
    assert found == {("WH", "ann"): (1, 7.0), ("WH", "bob"): (1, 1.0), ("WH", None): (0, 5.0), ("B", None): (0, 0.0)}


def test_compute_usage_window(spark):
    hours = [dt.datetime(2026, 4, 6, 15), dt.datetime(2026, 4, 6, 16), dt.datetime(2026, 4, 8, 16), dt.datetime(2026, 4, 8, 17)]
    metering = spark.createDataFrame(
        [(h, h + dt.timedelta(hours=1), 1, "WH", 1.0, 0.5, 0.5) for h in hours],
        "start_time timestamp_ntz, end_time timestamp_ntz, warehouse_id long, warehouse_name string, "
        "credits_used double, credits_used_compute double, credits_used_cloud_services double",
    )
    got = [r["start_time"] for r in usage.compute_usage(metering, "WH", NOW, days=2).collect()]
    assert got == [dt.datetime(2026, 4, 8, 16), dt.datetime(2026, 4, 6, 16)]


def test_revenue_reports_agree(spark, data_dir):
    for folder in ("sf0.001", "odd"):
        rows = reports.kpi_reconciliation(spark, f"{data_dir}/{folder}").collect()
        assert len(rows) == 4 and all(r["agrees"] for r in rows)


def _order_fact(spark, rows):
    return spark.createDataFrame(
        rows, "order_date date, status string, customer_segment string, customer_id string, net_order_amount decimal(38,2)")


def _reports(fact):
    daily = kpis.revenue_by_day(fact)
    return {"daily": daily, "running": kpis.running_revenue(daily), "segments": kpis.customer_segment_kpis(fact),
            "overall": kpis.average_order_value(fact)}


def test_reconciliation_finds_a_damaged_report(spark):
    day = dt.date(2026, 1, 1)
    fact = _order_fact(spark, [(day, "shipped", "Gold", "C1", Decimal(5)), (None, "shipped", None, "C2", Decimal(7)),
                               (day, "cancelled", "Gold", "C1", Decimal(9))])
    right = _reports(fact)
    assert [tuple(r) for r in kpis.kpi_reconciliation(**right).collect()] == [
        (s, 2, Decimal(12), True) for s in ("average_order_value", "customer_segment_kpis", "revenue_by_day", "running_revenue")]
    # the damage is made up for the test: one report misses its rows without a date or segment
    damaged = right | {"segments": right["segments"].where("customer_segment <> 'Unknown'")}
    assert [r["agrees"] for r in kpis.kpi_reconciliation(**damaged).collect()] == [True, False, True, True]


def test_reconciliation_without_orders_has_four_rows(spark):
    rows = kpis.kpi_reconciliation(**_reports(_order_fact(spark, []))).collect()
    assert [(r["order_count"], r["revenue"], r["agrees"]) for r in rows] == [(0, None, None)] * 4


def test_daily_and_overall_revenue_read_no_customers(spark, data_dir):
    for report in (reports.revenue_by_day, reports.average_order_value, reports.running_revenue):
        assert not any("customers_raw" in f for f in report(spark, f"{data_dir}/sf0.001").inputFiles())


@settings(max_examples=15, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["2026-01-01", "2026-01-02", None]),
            st.sampled_from(["delivered", "cancelled", "processing", None]),
            st.decimals(min_value=0, max_value=1000, places=2),
        ),
        min_size=1,
        max_size=12,
    )
)
def test_daily_and_overall_revenue_agree(spark, orders):
    fact = spark.createDataFrame(
        [(f"O{i}", None if d is None else dt.date.fromisoformat(d), s, "Gold", net) for i, (d, s, net) in enumerate(orders)],
        "order_id string, order_date date, status string, customer_segment string, net_order_amount decimal(38,2)",
    ).withColumn("customer_id", F.lit("C1"))
    daily = kpis.revenue_by_day(fact)
    overall = kpis.average_order_value(fact).first()
    running = kpis.running_revenue(daily).collect()
    completed = [net for d, s, net in orders if s not in (None, "cancelled", "returned")]
    expected = sum(completed) if completed else None
    assert overall["revenue"] == expected
    if expected is not None:
        assert sum(r["revenue"] for r in daily.collect()) == expected
        last = [r for r in running if r["order_date"] is None] or sorted(running, key=lambda r: r["order_date"])[-1:]
        assert last[0]["running_revenue"] == expected


def test_order_fact_invariants(spark, data_dir):
    for folder in ("sf0.001", "odd"):
        m = reports.models(spark, f"{data_dir}/{folder}")
        fact = m.fact_orders
        assert fact.where("net_order_amount < 0").count() == 0
        assert fact.count() == m.stg_orders.count()
        assert fact.where("gross_order_amount - discount_amount > 0 AND net_order_amount != gross_order_amount - discount_amount").count() == 0
        lines = m.fact_order_items
        assert lines.count() == m.stg_order_items.count()
