"""Data quality rules, declared as data over two reusable shapes.

A rule returns the offending rows as ``(key, issue_type, issue_description,
severity)``. "Has no parent" rules are left anti joins, so a NULL key always
counts as missing and each child row is checked once whatever the parent's
size; "matches a predicate" rules are plain filters. Rule outputs are stacked
with duplicates kept, as an order with two bad lines is two issues.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopline.operators.joins import join_parents


@dataclass(frozen=True)
class Rule:
    """One quality rule: what it checks, how it reports, and how severe it is."""

    issue_type: str
    description: str
    severity: str
    subject: str  # name of the input whose rows are checked
    key: str  # column reported as the issue key
    parent: str | None = None  # for "has no parent" rules, the parent input
    link: str | None = None  # column that must find a parent
    predicate: str | None = None  # for predicate rules, a SQL condition

    def apply(self, inputs: Mapping[str, DataFrame]) -> DataFrame:
        rows = inputs[self.subject]
        if self.parent is not None:
            # Distinct parent keys: a partial aggregate shrinks a hot key to one
            # row per map task before the anti join shuffles it.
            parents = inputs[self.parent].select(self.link).where(F.col(self.link).isNotNull()).distinct()
            bad = join_parents(rows, parents, self.link, "left_anti")
        else:
            bad = rows.where(F.coalesce(F.expr(self.predicate), F.lit(False)))
        return bad.select(
            F.col(self.key).alias(self.key),
            F.lit(self.issue_type).alias("issue_type"),
            F.lit(self.description).alias("issue_description"),
            F.lit(self.severity).alias("severity"),
        )


# The order-level rules and their messages.
ORDER_RULES = (
    Rule(
        "MISSING_CUSTOMER",
        "Order customer_id does not exist in dim_customers",
        "HIGH",
        subject="stg_orders",
        key="order_id",
        parent="dim_customers",
        link="customer_id",
    ),
    Rule(
        "ORDER_WITH_NO_ITEMS",
        "Order has no order item rows",
        "HIGH",
        subject="stg_orders",
        key="order_id",
        parent="stg_order_items",
        link="order_id",
    ),
    Rule(
        "INVALID_PRODUCT",
        "Order item product_id does not exist in dim_products",
        "MEDIUM",
        subject="stg_order_items",
        key="order_id",
        parent="dim_products",
        link="product_id",
    ),
    Rule(
        "INVALID_ITEM_AMOUNT",
        "Order item has zero/negative quantity or price",
        "MEDIUM",
        subject="stg_order_items",
        key="order_id",
        predicate="quantity IS NULL OR quantity <= 0 OR unit_price IS NULL OR unit_price <= 0",
    ),
    Rule(
        "DISCOUNT_EXCEEDS_GROSS_AMOUNT",
        "Discount is greater than gross order amount",
        "MEDIUM",
        subject="fact_orders",
        key="order_id",
        predicate="discount_amount > gross_order_amount",
    ),
)

# The customer-level rules and their messages.
CUSTOMER_RULES = (
    Rule(
        "INVALID_EMAIL",
        "Email does not match a basic email pattern",
        "LOW",
        subject="dim_customers",
        key="customer_id",
        predicate="NOT is_valid_email",
    ),
)

RULES = {r.issue_type: r for r in ORDER_RULES + CUSTOMER_RULES}


def run_rule(issue_type: str, inputs: Mapping[str, DataFrame]) -> DataFrame:
    """Offending rows of one rule by its issue type."""
    return RULES[issue_type].apply(inputs)


def _stack(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def order_quality_issues(inputs: Mapping[str, DataFrame], sort: bool = True) -> DataFrame:
    """All order-level issues, duplicates kept, by severity text, type and order id."""
    issues = _stack([r.apply(inputs) for r in ORDER_RULES])
    if not sort:
        return issues
    return issues.orderBy("severity", "issue_type", F.asc_nulls_last("order_id"))


def customer_quality_issues(inputs: Mapping[str, DataFrame], sort: bool = True) -> DataFrame:
    """All customer-level issues, by customer id."""
    issues = _stack([r.apply(inputs) for r in CUSTOMER_RULES])
    return issues.orderBy(F.asc_nulls_last("customer_id")) if sort else issues


def quality_summary(order_issues: DataFrame, customer_issues: DataFrame) -> DataFrame:
    """Issue counts per checked object, issue type and severity; clean rules have no row."""

    def count(df: DataFrame, obj: str) -> DataFrame:
        return df.groupBy("issue_type", "severity").agg(F.count(F.lit(1)).alias("issue_count")).select(
            F.lit(obj).alias("object_checked"), "issue_type", "severity", "issue_count"
        )

    return count(order_issues, "orders").unionByName(count(customer_issues, "customers")).orderBy(
        "object_checked", "severity", "issue_type"
    )


def issue_counts(inputs: Mapping[str, DataFrame]) -> DataFrame:
    """``issue_type`` and ``issues`` for every rule, clean ones included."""
    return _stack([r.apply(inputs).agg(F.count(F.lit(1)).alias("issues")).select(F.lit(r.issue_type).alias("issue_type"), "issues") for r in RULES.values()])


def quality_issue_lineage(order_issues: DataFrame, orders_raw: DataFrame, clean_key: Column) -> DataFrame:
    """Every raw version of each order with an issue, marking the version staging kept.

    Issues are reduced to distinct (order_id, issue_type) first. Raw rows are
    grouped per cleaned key to find the winning version with an aggregate,
    not a window, so a key with many versions never lands in one task.
    """
    issues = order_issues.where(F.col("order_id").isNotNull()).select("order_id", "issue_type", "severity").distinct()
    raw = orders_raw.select(
        clean_key.alias("_key"), F.col("order_id").alias("raw_order_id"), "loaded_at", "source_file"
    ).where(F.col("_key").isNotNull())
    top = raw.groupBy("_key").agg(F.max(F.struct("loaded_at", "source_file")).alias("_top"))
    versions = raw.join(top, "_key").select(
        "_key",
        "raw_order_id",
        "loaded_at",
        "source_file",
        ((F.col("loaded_at") == F.col("_top.loaded_at")) & (F.col("source_file") == F.col("_top.source_file"))).alias(
            "is_current"
        ),
    )
    joined = issues.join(versions, issues["order_id"] == versions["_key"], "left")
    return joined.select("order_id", "issue_type", "severity", "raw_order_id", "loaded_at", "source_file", "is_current")


def most_frequent_issues(summary: DataFrame, n: int = 1) -> DataFrame:
    """The n checks that found the most issues, from the quality summary."""
    return summary.orderBy(F.desc("issue_count"), "object_checked", "issue_type").limit(n)
