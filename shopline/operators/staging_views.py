"""The staging models as catalog views.

A session view of a DataFrame keeps the list of files it was made with. These
views are SQL text, which Spark plans anew at each read, so they show rows
loaded after they were published, and any SQL client can use them by name. They return what
the functions of ``staging`` return.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import SparkSession

from shopline.functions.cleaning import (
    DATE_PATTERN,
    EMAIL_PATTERN,
    FALSE_WORDS,
    MONEY,
    NULL_TOKENS,
    NUMBER_PATTERN,
    QUANTITY,
    TRUE_WORDS,
    WORD_BREAK,
    AMOUNT,
)
from shopline.operators.staging import KEY_OF


def _words(values: Sequence[str]) -> str:
    return ", ".join(f"'{v}'" for v in values)


def _text(c: str) -> str:
    return f"(CASE WHEN trim({c}) NOT IN ({_words(NULL_TOKENS)}) THEN trim({c}) END)"


def _title(c: str) -> str:
    capital = "word -> concat(upper(substring(word, 1, 1)), substring(word, 2))"
    return f'array_join(transform(split(lower({_text(c)}), r"{WORD_BREAK}"), {capital}), \'\')'


def _matching(c: str, pattern: str, kind: str) -> str:
    return f'(CASE WHEN {_text(c)} RLIKE r"{pattern}" THEN try_cast({_text(c)} AS {kind}) END)'


def _boolean(c: str) -> str:
    return f"CASE WHEN lower({_text(c)}) IN ({_words(TRUE_WORDS)}) THEN true WHEN lower({_text(c)}) IN ({_words(FALSE_WORDS)}) THEN false END"


_LINEAGE = {"loaded_at": "loaded_at", "source_file": "source_file"}

#: Each model's raw table and the SQL of its columns.
VIEWS = {
    "stg_customers": ("customers_raw", {
        "customer_id": _text("customer_id"),
        "first_name": _title("first_name"),
        "last_name": _title("last_name"),
        "email": f"lower({_text('email')})",
        "city": _title("city"),
        "country": f"upper({_text('country')})",
        "customer_segment": _text("segment"),
        "signup_date": _matching("signup_date", DATE_PATTERN, "date"),
        "marketing_opt_in": _boolean("marketing_opt_in"),
        "is_valid_email": f'lower({_text("email")}) RLIKE r"{EMAIL_PATTERN}"',
        **_LINEAGE,
    }),
    "stg_products": ("products_raw", {
        "product_id": _text("product_id"),
        "sku": f"upper({_text('sku')})",
        "product_name": _text("product_name"),
        "category": _text("category"),
        "brand": _text("brand"),
        "unit_price": _matching("unit_price", NUMBER_PATTERN, MONEY),
        "active_flag": _boolean("active_flag"),
        **_LINEAGE,
    }),
    "stg_orders": ("orders_raw", {
        "order_id": _text("order_id"),
        "customer_id": _text("customer_id"),
        "order_date": _matching("order_date", DATE_PATTERN, "date"),
        "status": f"lower({_text('status')})",
        "payment_method": f"lower({_text('payment_method')})",
        "shipping_city": _title("shipping_city"),
        "discount_amount": f"CAST(coalesce({_matching('discount_amount', NUMBER_PATTERN, MONEY)}, 0) AS {MONEY})",
        **_LINEAGE,
    }),
    "stg_order_items": ("order_items_raw", {
        "order_item_id": _text("order_item_id"),
        "order_id": _text("order_id"),
        "product_id": _text("product_id"),
        "quantity": _matching("quantity", NUMBER_PATTERN, QUANTITY),
        "unit_price": _matching("unit_price", NUMBER_PATTERN, MONEY),
        "gross_item_amount": f"CAST(try_multiply({_matching('quantity', NUMBER_PATTERN, QUANTITY)}, {_matching('unit_price', NUMBER_PATTERN, MONEY)}) AS {AMOUNT})",
        **_LINEAGE,
    }),
}


def view_sql(name: str, source: str, columns: Sequence[str]) -> str:
    """The SELECT of one staging model over ``source``, a raw table of these columns."""
    raw, fields = VIEWS[name]
    ties = [f"{c} ASC NULLS FIRST" for c in columns if c not in _LINEAGE]
    order = ", ".join(["loaded_at DESC", "source_file DESC", *ties])
    latest = f"SELECT *, row_number() OVER (PARTITION BY {_text(KEY_OF[raw])} ORDER BY {order}) AS _row FROM {source}"
    return f"SELECT {', '.join(f'{sql} AS {alias}' for alias, sql in fields.items())} FROM ({latest}) WHERE _row = 1"


def publish_staging_views(spark: SparkSession, namespace: str, sources: Mapping[str, str]) -> dict[str, str]:
    """Create the four models' views in a namespace, over each raw table's name or ``parquet.`folder```; returns their full names."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}`")
    published = {name: f"`{namespace}`.`{name}`" for name in VIEWS}
    for name, view in published.items():
        source = sources[VIEWS[name][0]]
        columns = spark.sql(f"SELECT * FROM {source}").columns
        spark.sql(f"CREATE OR REPLACE VIEW {view} AS {view_sql(name, source, columns)}")
    return published
