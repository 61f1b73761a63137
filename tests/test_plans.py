"""Plan shapes that keep the reports scalable: no pair explosions, no Python in the hot path,
partial aggregation before shuffles, filters pushed into the scans."""

import pytest

from shopline.plans import reports

READ_ONLY_REPORTS = [
    "stg_customers", "stg_products", "stg_orders", "stg_order_items", "stg_events", "stg_event_items",
    "superseded_raw_rows", "raw_row_counts", "order_item_rollup", "revenue_by_day", "product_revenue",
    "customer_segment_kpis", "average_order_value", "running_revenue", "top_products", "first_revenue_days",
    "kpi_reconciliation", "customer_behavior", "segment_behavior_revenue", "segment_behavior_revenue_per_customer",
    "earliest_events", "first_event_items", "sample_event_payloads", "dq_missing_customer", "dq_order_with_no_items",
    "dq_invalid_product", "dq_invalid_item_amount", "dq_discount_exceeds_gross", "dq_invalid_email",
    "customer_quality_issues", "query_history", "compute_usage", "task_run_history",
]

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas")


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", READ_ONLY_REPORTS)
def test_no_pair_explosion_or_python(spark, data_dir, name):
    plan = physical_plan(getattr(reports, name)(spark, f"{data_dir}/sf0.001"))
    for operator in FORBIDDEN:
        assert operator not in plan, f"{name} plans {operator}"


def test_dedup_limits_each_key_before_the_shuffle(spark, data_dir):
    plan = physical_plan(reports.stg_orders(spark, f"{data_dir}/sf0.001"))
    partial = plan.index("WindowGroupLimit")
    assert "Partial" in plan and "Final" in plan
    assert plan.rfind("Exchange hashpartitioning(_key") < plan.rfind("WindowGroupLimit")
    assert partial >= 0


def test_aggregates_are_partial_before_exchange(spark, data_dir):
    plan = physical_plan(reports.customer_behavior(spark, f"{data_dir}/sf0.001"))
    assert "partial_count" in plan


def test_usage_filters_reach_the_scan(spark, data_dir):
    plan = physical_plan(reports.task_run_history(spark, f"{data_dir}/sf0.001"))
    assert "PushedFilters: [IsNotNull(task_name), EqualTo(task_name,AUDIT_INCOMING_ORDERS)]" in plan
    plan = physical_plan(reports.compute_usage(spark, f"{data_dir}/sf0.001"))
    assert "EqualTo(warehouse_name,SHOP_WH)" in plan


def test_reports_read_only_needed_columns(spark, data_dir):
    plan = physical_plan(reports.sample_event_payloads(spark, f"{data_dir}/sf0.001"))
    assert "ReadSchema: struct<event_payload:string>" in plan
    plan = physical_plan(reports.query_history(spark, f"{data_dir}/sf0.001"))
    assert "role_name" not in plan
