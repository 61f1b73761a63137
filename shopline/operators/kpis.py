"""Revenue KPIs over the order and order line facts.

Completed orders are those whose status is set and is neither cancelled nor
returned, so processing and on-hold orders count and orders without lines
count with a net of zero. Every KPI is a partial-then-final aggregate; the
global windows (rank, running total) run after aggregation, over one row per
product or per day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopline.functions import AMOUNT

EXCLUDED_STATUSES = ("cancelled", "returned")

AVERAGE = "decimal(38,6)"


def completed(status: Column | None = None, excluded: tuple[str, ...] = EXCLUDED_STATUSES) -> Column:
    """Status is set and not excluded; a NULL status is never completed."""
    status = F.col("status") if status is None else status
    return status.isNotNull() & ~status.isin(*excluded)


def revenue_orders(fact_orders: DataFrame, excluded: tuple[str, ...] = EXCLUDED_STATUSES) -> DataFrame:
    """Orders that count toward revenue."""
    return fact_orders.where(completed(F.col("status"), excluded))


def average(total: Column, count: Column) -> Column:
    """total / count rounded half up to six places."""
    return F.round(total / count, 6).cast(AVERAGE)


def revenue_by_day(fact_orders: DataFrame) -> DataFrame:
    """Per order_date: completed order count, net revenue and average order value."""
    return (
        revenue_orders(fact_orders)
        .groupBy("order_date")
        .agg(F.count(F.lit(1)).alias("order_count"), F.sum("net_order_amount").cast(AMOUNT).alias("revenue"))
        .select("order_date", "order_count", "revenue", average(F.col("revenue"), F.col("order_count")).alias("average_order_value"))
    )


def product_revenue(fact_order_items: DataFrame) -> DataFrame:
    """Gross revenue and units per product over all lines, any status, with a global rank.

    The rank is 1 plus the number of products with strictly more revenue, a
    NULL revenue ranking above every number. It is a window over one row per
    product, whose count is bounded by the catalog.
    """
    per_product = (
        fact_order_items.where(F.col("product_id").isNotNull())
        .groupBy("product_id", "product_name", "category", "brand")
        .agg(F.sum("gross_item_amount").cast(AMOUNT).alias("revenue"), F.sum("quantity").alias("units_sold"))
    )
    rank = F.rank().over(Window.orderBy(F.desc_nulls_first("revenue")))
    return per_product.select(
        "product_id", "product_name", "category", "brand", "revenue", "units_sold",
        rank.cast("bigint").alias("revenue_rank"),
    )


def top_products(ranked: DataFrame, n: int = 10) -> DataFrame:
    """First n products by rank, ties cut by product_id."""
    return ranked.orderBy(F.asc("revenue_rank"), F.asc_nulls_last("product_id")).limit(n)


def customer_segment_kpis(fact_orders: DataFrame) -> DataFrame:
    """Per segment (NULL becomes 'Unknown'): distinct customers, orders, revenue, average."""
    return (
        revenue_orders(fact_orders)
        .groupBy(F.coalesce(F.col("customer_segment"), F.lit("Unknown")).alias("customer_segment"))
        .agg(
            F.count_distinct("customer_id").alias("customers_with_orders"),
            F.count(F.lit(1)).alias("orders"),
            F.sum("net_order_amount").cast(AMOUNT).alias("revenue"),
        )
        .select(
            "customer_segment",
            "customers_with_orders",
            "orders",
            "revenue",
            average(F.col("revenue"), F.col("orders")).alias("average_order_value"),
        )
    )


def average_order_value(fact_orders: DataFrame) -> DataFrame:
    """One row: completed orders, their net revenue and average order value."""
    return (
        revenue_orders(fact_orders)
        .agg(F.count(F.lit(1)).alias("completed_orders"), F.sum("net_order_amount").cast(AMOUNT).alias("revenue"))
        .select(
            "completed_orders",
            "revenue",
            average(F.col("revenue"), F.col("completed_orders")).alias("average_order_value"),
        )
    )


def running_revenue(daily: DataFrame) -> DataFrame:
    """Daily revenue with its cumulative total; the NULL date sorts after every date."""
    window = Window.orderBy(F.asc_nulls_last("order_date")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select(
        "order_date",
        "revenue",
        F.sum("revenue").over(window).cast(AMOUNT).alias("running_revenue"),
    )


def first_revenue_days(daily: DataFrame, n: int = 10) -> DataFrame:
    """The earliest n days of the daily report, the NULL date last."""
    return daily.orderBy(F.asc_nulls_last("order_date")).limit(n)


def kpi_reconciliation(daily: DataFrame, running: DataFrame, segments: DataFrame, overall: DataFrame) -> DataFrame:
    """Completed orders and revenue as each revenue report gives them, checked against the overall KPI.

    Takes the results of ``revenue_by_day``, ``running_revenue``,
    ``customer_segment_kpis`` and ``average_order_value``. The running total
    counts no orders, so it takes the daily report's count. Always four rows;
    ``agrees`` is NULL when a total is NULL, as without any completed order.
    """

    def total(source: str, report: DataFrame, orders: str) -> DataFrame:
        return report.agg(F.sum(orders).alias("order_count"), F.sum("revenue").alias("revenue")).select(
            F.lit(source).alias("source"),
            F.coalesce("order_count", F.lit(0)).cast("bigint").alias("order_count"),
            F.col("revenue").cast(AMOUNT).alias("revenue"),
        )

    by_day = total("revenue_by_day", daily, "order_count")
    last_day = F.struct(F.col("order_date").isNull(), F.col("order_date"))
    last = running.agg(F.max_by("running_revenue", last_day).cast(AMOUNT).alias("revenue"))
    running_total = (
        by_day.select("order_count", F.lit(None).cast(AMOUNT).alias("revenue"))
        .unionByName(last.select(F.lit(None).cast("bigint").alias("order_count"), "revenue"))
        .agg(F.max("order_count").alias("order_count"), F.max("revenue").alias("revenue"))
        .withColumn("source", F.lit("running_revenue"))
    )
    totals = (
        by_day.unionByName(total("customer_segment_kpis", segments, "orders"))
        .unionByName(total("average_order_value", overall, "completed_orders"))
        .unionByName(running_total)
    )
    four_rows = Window.partitionBy()
    is_overall = F.col("source") == "average_order_value"
    count = F.max(F.when(is_overall, F.col("order_count"))).over(four_rows)
    revenue = F.max(F.when(is_overall, F.col("revenue"))).over(four_rows)
    agrees = F.when((F.col("revenue") == revenue).isNotNull(), (F.col("revenue") == revenue) & (F.col("order_count") == count))
    return totals.select("source", "order_count", "revenue", agrees.alias("agrees")).orderBy("source")


def best_segments(segments: DataFrame, n: int = 1) -> DataFrame:
    """The n segments with the most completed revenue (ties by segment name)."""
    return segments.orderBy(F.desc_nulls_last("revenue"), F.asc_nulls_last("customer_segment")).limit(n)
