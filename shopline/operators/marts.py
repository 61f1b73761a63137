"""Mart models: customer and product dimensions, the order line fact and the order fact.

Line totals are aggregated per order before the order fact joins them, so the
join sees one row per order on each side. Joins are left equi-joins that leave
the physical choice to adaptive execution: the product catalog, of fixed size,
is broadcast once its measured size is under the threshold. A customer holding a
large share of orders is split over several tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopline.functions import AMOUNT, QUANTITY, net_amount
from shopline.operators.joins import join_parents

CUSTOMER_COLUMNS = (
    "customer_id",
    "first_name",
    "last_name",
    "email",
    "city",
    "country",
    "customer_segment",
    "signup_date",
    "marketing_opt_in",
    "is_valid_email",
)

PRODUCT_COLUMNS = ("product_id", "sku", "product_name", "category", "brand", "unit_price", "active_flag")

def dim_customers(stg_customers: DataFrame) -> DataFrame:
    """The ten business columns of the staged customers."""
    return stg_customers.select(*CUSTOMER_COLUMNS)


def dim_products(stg_products: DataFrame) -> DataFrame:
    """The seven business columns of the staged products, inactive ones included."""
    return stg_products.select(*PRODUCT_COLUMNS)


def fact_order_items(stg_order_items: DataFrame, products: DataFrame) -> DataFrame:
    """Each staged line with its product's category, brand and name; the line keeps its price."""
    attrs = products.select("product_id", "category", "brand", "product_name")
    return stg_order_items.select(
        "order_item_id", "order_id", "product_id", "quantity", "unit_price", "gross_item_amount"
    ).join(attrs, "product_id", "left").select(
        "order_item_id",
        "order_id",
        "product_id",
        "quantity",
        "unit_price",
        "gross_item_amount",
        "category",
        "brand",
        "product_name",
    )


def order_item_rollup(stg_order_items: DataFrame) -> DataFrame:
    """Per order_id: line count, total quantity and gross amount, missing values as zero."""
    return stg_order_items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("order_item_rows"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast(QUANTITY).alias("total_quantity"),
        F.coalesce(F.sum("gross_item_amount"), F.lit(0)).cast(AMOUNT).alias("gross_order_amount"),
    ).select(
        "order_id",
        "order_item_rows",
        "total_quantity",
        "gross_order_amount",
    )


def order_amounts(stg_orders: DataFrame, stg_order_items: DataFrame) -> DataFrame:
    """Each staged order with its line totals and a net floored at zero; reads no customers."""
    rollup = order_item_rollup(stg_order_items.where(F.col("order_id").isNotNull()))
    gross = F.coalesce(F.col("gross_order_amount"), F.lit(0)).cast(AMOUNT)
    return stg_orders.join(rollup, "order_id", "left").select(
        "order_id",
        "customer_id",
        "order_date",
        "status",
        "payment_method",
        "shipping_city",
        F.coalesce(F.col("order_item_rows"), F.lit(0)).cast("bigint").alias("order_item_rows"),
        F.coalesce(F.col("total_quantity"), F.lit(0)).cast(QUANTITY).alias("total_quantity"),
        gross.alias("gross_order_amount"),
        "discount_amount",
        net_amount(gross, F.col("discount_amount")).alias("net_order_amount"),
    )


def fact_orders(stg_orders: DataFrame, stg_order_items: DataFrame, customers: DataFrame) -> DataFrame:
    """The order amounts with the segment of each order's customer."""
    segments = customers.where(F.col("customer_id").isNotNull()).select("customer_id", "customer_segment")
    return join_parents(order_amounts(stg_orders, stg_order_items), segments, "customer_id", "left").select(
        "order_id",
        "customer_id",
        "order_date",
        "status",
        "payment_method",
        "shipping_city",
        "customer_segment",
        "order_item_rows",
        "total_quantity",
        "gross_order_amount",
        "discount_amount",
        "net_order_amount",
    )
