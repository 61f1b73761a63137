"""Reports over a folder of raw tables, one function per report.

Each function takes a session and the folder holding the raw tables as
``<name>.parquet`` and returns a lazy DataFrame: the staging, mart and KPI
steps are one plan, so a report reads only the raw columns it needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopline.functions import clean_text
from shopline.operators import events, kpis, quality, staging, usage
from shopline.operators.staging_views import publish_staging_views
from shopline.plans.models import RetailModels
from shopline.tables import RawTables

# Defaults of the usage reports: the service user and shared warehouse they
# watch, the report clock, and the audit task whose runs are listed.
SERVICE_USER = "ETL_SERVICE"
SHARED_WAREHOUSE = "SHOP_WH"
REPORT_TIME = "2026-04-08 16:00:00"
AUDIT_TASK = "AUDIT_INCOMING_ORDERS"


def models(spark: SparkSession, source_dir: str, reuse: tuple[str, ...] = ()) -> RetailModels:
    """The model graph over the raw tables in ``source_dir``.

    ``reuse`` names the models a report reads several times; each is stored
    once on first use instead of being recomputed per reader.
    """
    return RetailModels(RawTables(spark, source_dir), reuse=reuse)


# staging --------------------------------------------------------------------
def stg_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return models(spark, source_dir).stg_customers


def stg_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return models(spark, source_dir).stg_products


def stg_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return models(spark, source_dir).stg_orders


def stg_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    return models(spark, source_dir).stg_order_items


def stg_events(spark: SparkSession, source_dir: str) -> DataFrame:
    return models(spark, source_dir).stg_events


def stg_event_items(spark: SparkSession, source_dir: str) -> DataFrame:
    return models(spark, source_dir).stg_event_items


def superseded_raw_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw rows that staging drops as stale or tied versions, for tracing duplicates."""
    raw = RawTables(spark, source_dir)
    return staging.all_superseded_rows({t: raw[t] for t in staging.KEY_OF})


def raw_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows per raw table, repeats and NULL keys included, sorted by table name."""
    raw = RawTables(spark, source_dir)
    return staging.row_counts(
        {t: raw[t] for t in ("customers_raw", "events_raw", "order_items_raw", "orders_raw", "products_raw")},
        "table_name",
    )


def staging_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the staging models by name and count the rows of each. The models follow later changes of the raw tables."""
    views = publish_staging_views(spark, "staging", {t: f"parquet.`{source_dir}/{t}.parquet`" for t in staging.KEY_OF})
    return staging.row_counts({name: spark.table(view) for name, view in views.items()}, "model_name")


# marts, read without storing ---------------------------------------------
def order_item_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    return models(spark, source_dir).order_item_rollup


# KPIs -----------------------------------------------------------------------
def revenue_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    return models(spark, source_dir).revenue_by_day


def product_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return models(spark, source_dir).product_revenue


def customer_segment_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    return models(spark, source_dir).customer_segment_kpis


def average_order_value(spark: SparkSession, source_dir: str) -> DataFrame:
    return models(spark, source_dir).average_order_value


def running_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return models(spark, source_dir).running_revenue


def top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.top_products(models(spark, source_dir).product_revenue, 10)


def first_revenue_days(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.first_revenue_days(models(spark, source_dir).revenue_by_day, 10)


def best_customer_segment(spark: SparkSession, source_dir: str) -> DataFrame:
    """The customer segment with the most completed-order revenue."""
    return kpis.best_segments(models(spark, source_dir).customer_segment_kpis, 1)


def kpi_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """The totals of the four revenue reports side by side, over an order fact stored once."""
    m = models(spark, source_dir, reuse=("fact_orders",))
    return kpis.kpi_reconciliation(m.revenue_by_day, m.running_revenue, m.customer_segment_kpis, m.average_order_value)


# events ---------------------------------------------------------------------
def customer_behavior(spark: SparkSession, source_dir: str) -> DataFrame:
    return models(spark, source_dir).customer_behavior


def segment_behavior_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    m = models(spark, source_dir)
    return events.segment_behavior_revenue(m.customer_behavior, m.order_amounts, fan_out=True)


def segment_behavior_revenue_per_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    m = models(spark, source_dir)
    return events.segment_behavior_revenue(m.customer_behavior, m.order_amounts, fan_out=False)


def earliest_events(spark: SparkSession, source_dir: str) -> DataFrame:
    return events.earliest_events(models(spark, source_dir).stg_events, 20)


def first_event_items(spark: SparkSession, source_dir: str) -> DataFrame:
    return events.first_event_items(models(spark, source_dir).stg_event_items, 20)


def sample_event_payloads(spark: SparkSession, source_dir: str) -> DataFrame:
    return events.sample_event_payloads(RawTables(spark, source_dir).events, 5)


# quality --------------------------------------------------------------------
def _rule(spark: SparkSession, source_dir: str, issue_type: str) -> DataFrame:
    return quality.run_rule(issue_type, models(spark, source_dir).quality_inputs())


def dq_missing_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    return _rule(spark, source_dir, "MISSING_CUSTOMER")


def dq_order_with_no_items(spark: SparkSession, source_dir: str) -> DataFrame:
    return _rule(spark, source_dir, "ORDER_WITH_NO_ITEMS")


def dq_invalid_product(spark: SparkSession, source_dir: str) -> DataFrame:
    return _rule(spark, source_dir, "INVALID_PRODUCT")


def dq_invalid_item_amount(spark: SparkSession, source_dir: str) -> DataFrame:
    return _rule(spark, source_dir, "INVALID_ITEM_AMOUNT")


def dq_discount_exceeds_gross(spark: SparkSession, source_dir: str) -> DataFrame:
    return _rule(spark, source_dir, "DISCOUNT_EXCEEDS_GROSS_AMOUNT")


def dq_invalid_email(spark: SparkSession, source_dir: str) -> DataFrame:
    return _rule(spark, source_dir, "INVALID_EMAIL")


# Models the quality rules read more than once: the staged orders (three rules
# and the order fact), the staged lines (three rules and the fact) and the
# staged customers (the dimension and the fact's segment).
QUALITY_MODELS = ("stg_customers", "stg_orders", "stg_order_items")


def order_quality_issues(spark: SparkSession, source_dir: str) -> DataFrame:
    return models(spark, source_dir, reuse=QUALITY_MODELS).prepare(*QUALITY_MODELS).order_quality_issues()


def customer_quality_issues(spark: SparkSession, source_dir: str) -> DataFrame:
    return models(spark, source_dir).customer_quality_issues()


def quality_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return models(spark, source_dir, reuse=QUALITY_MODELS).prepare(*QUALITY_MODELS).quality_summary()


def most_frequent_quality_issue(spark: SparkSession, source_dir: str) -> DataFrame:
    """The quality check that found the most issues."""
    return quality.most_frequent_issues(quality_summary(spark, source_dir), 1)


def quality_issue_lineage(spark: SparkSession, source_dir: str) -> DataFrame:
    m = models(spark, source_dir, reuse=QUALITY_MODELS).prepare(*QUALITY_MODELS)
    return quality.quality_issue_lineage(
        m.order_quality_issues(sort=False), m.raw["orders_raw"], clean_text("order_id")
    )


def campaign_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue by marketing source and campaign."""
    return models(spark, source_dir).campaign_revenue


# usage ------------------------------------------------------------------------
def query_history(spark: SparkSession, source_dir: str) -> DataFrame:
    log = RawTables(spark, source_dir)["query_log"]
    return usage.query_history(log, SERVICE_USER, SHARED_WAREHOUSE, REPORT_TIME, hours=8, n=50)


def heaviest_queries(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten queries of the query log that scanned the most bytes."""
    return usage.heaviest_queries(RawTables(spark, source_dir)["query_log"], n=10)


def compute_usage(spark: SparkSession, source_dir: str) -> DataFrame:
    metering = RawTables(spark, source_dir)["warehouse_metering"]
    return usage.compute_usage(metering, SHARED_WAREHOUSE, REPORT_TIME, days=2)


def credits_by_user(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each user's queries cost on each warehouse, and what idle hours cost."""
    tables = RawTables(spark, source_dir)
    return usage.credits_by_user(tables["query_log"], tables["warehouse_metering"])


def task_run_history(spark: SparkSession, source_dir: str) -> DataFrame:
    runs = RawTables(spark, source_dir)["task_runs"]
    return usage.task_run_history(runs, AUDIT_TASK, n=10)

