"""Clickstream models over raw JSON event documents.

A payload is parsed once per row into its fields as text, the nested context and
the elements of the items array included. A context or items value of another
kind, such as a string that holds JSON, counts as missing. Events are
aggregated per customer before they meet the customer dimension, so the one
customer who holds a large share of events is combined map-side and the join
sees one row per customer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopline.functions import AMOUNT, parse_money, parse_quantity, safe_timestamp_ntz
from shopline.functions.cleaning import JSON_NUMBER_PATTERN
from shopline.functions.json_fields import numbers_as_text, with_json_fields
from shopline.operators.kpis import average, completed, revenue_orders

EVENT_FIELDS = (
    "event_id",
    "event_timestamp",
    "customer_id",
    "session_id",
    "event_type",
    "page",
    "product_id",
    "order_id",
    "device",
)

ITEM_FIELDS = ("product_id", "quantity", "unit_price")


def stg_events(events_raw: DataFrame) -> DataFrame:
    """Eleven fields of each event document, two from the nested context; payload kept.

    Strings are taken as they are: no trimming, case folding or dedup. A number is taken as it is written.
    """
    lineage = ("event_payload", "loaded_at", "source_file")
    schema = ", ".join(f"{f} string" for f in EVENT_FIELDS) + ", context struct<utm_source: string, campaign: string>"
    doc = numbers_as_text(F.col("event_payload"), (*EVENT_FIELDS, "utm_source", "campaign"))
    fields = events_raw.select(F.from_json(doc, schema).alias("event"), *lineage)
    return fields.select("event.*", *lineage).select(
        "event_id",
        safe_timestamp_ntz(F.col("event_timestamp")).alias("event_timestamp"),
        "customer_id",
        "session_id",
        "event_type",
        "page",
        "product_id",
        "order_id",
        "device",
        "context.utm_source",
        "context.campaign",
        F.col("event_payload").alias("raw_event_payload"),
        "loaded_at",
        "source_file",
    )


def stg_event_items(events_raw: DataFrame) -> DataFrame:
    """One row per element of an event's items array, with its position from 0.

    Empty arrays, missing or null items and single objects give no row.
    Quantity and price may be numbers or numeric text; other values are NULL.
    """
    schema = "event_id string, customer_id string, event_type string, items array<string>"
    doc = numbers_as_text(F.col("event_payload"), ("event_id", "customer_id", "event_type", "product_id"))
    exploded = events_raw.select(F.from_json(doc, schema).alias("event")).select("event.*").select(
        "event_id",
        "customer_id",
        "event_type",
        F.posexplode("items").alias("item_index", "element"),
    )
    items = with_json_fields(
        exploded, "element", ITEM_FIELDS, keep=("event_id", "customer_id", "event_type", "item_index")
    )
    return items.select(
        "event_id",
        "customer_id",
        "event_type",
        F.col("item_index").cast("bigint").alias("item_index"),
        "product_id",
        parse_quantity(F.trim(F.col("quantity")), JSON_NUMBER_PATTERN).alias("quantity"),
        parse_money(F.trim(F.col("unit_price")), JSON_NUMBER_PATTERN).alias("unit_price"),
    )


def customer_event_profile(stg_events: DataFrame) -> DataFrame:
    """Per non-NULL customer_id: event counts by type, distinct sessions, first and last time."""
    return (
        stg_events.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count("event_id").alias("total_events"),
            F.count_if(F.col("event_type") == "product_view").alias("product_views"),
            F.count_if(F.col("event_type") == "add_to_cart").alias("add_to_cart_events"),
            F.count_if(F.col("event_type") == "purchase").alias("purchase_events"),
            F.count_distinct("session_id").alias("sessions"),
            F.min("event_timestamp").alias("first_event_at"),
            F.max("event_timestamp").alias("last_event_at"),
        )
    )


def customer_behavior(dim_customers: DataFrame, stg_events: DataFrame) -> DataFrame:
    """Every customer of the dimension with their clickstream profile; no events means zeros."""
    profile = customer_event_profile(stg_events)
    joined = dim_customers.select("customer_id", "customer_segment", "city").join(profile, "customer_id", "left")
    zero = F.lit(0).cast("bigint")
    return joined.select(
        "customer_id",
        "customer_segment",
        "city",
        *[
            F.coalesce(F.col(c), zero).alias(c)
            for c in ("total_events", "product_views", "add_to_cart_events", "purchase_events", "sessions")
        ],
        "first_event_at",
        "last_event_at",
    )


def _completed_revenue_per_customer(fact_orders: DataFrame) -> DataFrame:
    return (
        fact_orders.where(completed() & F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("completed_orders"), F.sum("net_order_amount").alias("known_revenue"))
    )


def segment_behavior_revenue(behavior: DataFrame, fact_orders: DataFrame, fan_out: bool = True) -> DataFrame:
    """Behaviour and completed-order revenue per customer segment (NULL is its own group).

    With ``fan_out`` each behaviour row counts once per completed order of its
    customer (once if it has none), as a join of customers to orders would
    count it; without it every customer counts once. Either way orders are
    first summed per customer, so no customer-order pair is ever built: the
    fan-out is a multiplication by the customer's order count.
    """
    per_customer = _completed_revenue_per_customer(fact_orders)
    joined = behavior.join(per_customer, "customer_id", "left")
    weight = F.greatest(F.coalesce(F.col("completed_orders"), F.lit(0)), F.lit(1)) if fan_out else F.lit(1)
    return (
        joined.groupBy("customer_segment")
        .agg(
            F.sum(weight).cast("bigint").alias("customers"),
            F.sum(F.col("product_views") * weight).cast("bigint").alias("product_views"),
            F.sum(F.col("add_to_cart_events") * weight).cast("bigint").alias("add_to_cart_events"),
            F.sum(F.col("purchase_events") * weight).cast("bigint").alias("purchase_events"),
            F.sum("known_revenue").cast(AMOUNT).alias("known_order_revenue"),
        )
    )


def earliest_events(stg_events: DataFrame, n: int = 20) -> DataFrame:
    """The n earliest events with seven descriptive columns; NULL times last."""
    return (
        stg_events.orderBy(
            F.asc_nulls_last("event_timestamp"), F.asc_nulls_last("event_id"), F.asc_nulls_last("source_file")
        )
        .limit(n)
        .select("event_id", "event_timestamp", "customer_id", "event_type", "device", "utm_source", "campaign")
    )


def first_event_items(items: DataFrame, n: int = 20) -> DataFrame:
    """The first n flattened items by event id (NULL last) and position."""
    return items.orderBy(F.asc_nulls_last("event_id"), F.asc("item_index")).limit(n)


def sample_event_payloads(events_raw: DataFrame, n: int = 5) -> DataFrame:
    """Any n raw payloads, unchanged, to look at the document shape."""
    return events_raw.select("event_payload").limit(n)


def campaign_revenue(stg_events: DataFrame, fact_orders: DataFrame) -> DataFrame:
    """Completed orders and their revenue per marketing source and campaign of the purchases that name them.

    However often a purchase was sent, an order counts once for each pair. An
    order under several pairs counts in full for each.
    """
    named = stg_events.where((F.col("event_type") == "purchase") & F.col("order_id").isNotNull())
    orders = revenue_orders(fact_orders).select("order_id", "net_order_amount")
    return (
        named.select("order_id", "utm_source", "campaign")
        .distinct()
        .join(orders, "order_id")
        .groupBy("utm_source", "campaign")
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("net_order_amount").cast(AMOUNT).alias("revenue"))
        .withColumn("average_order_value", average(F.col("revenue"), F.col("orders")))
    )
