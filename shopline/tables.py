"""Names and schemas of the raw layer, and access to a folder of raw tables.

Raw CSV tables keep every field as text, bound by position, followed by two
lineage columns: ``loaded_at`` (one load time per load) and ``source_file``
(the landed path relative to the landing folder).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Field order of each landed CSV export.
CSV_FIELDS: dict[str, tuple[str, ...]] = {
    "customers_raw": (
        "customer_id",
        "first_name",
        "last_name",
        "email",
        "city",
        "country",
        "segment",
        "signup_date",
        "marketing_opt_in",
    ),
    "products_raw": (
        "product_id",
        "sku",
        "product_name",
        "category",
        "brand",
        "unit_price",
        "active_flag",
    ),
    "orders_raw": (
        "order_id",
        "customer_id",
        "order_date",
        "status",
        "payment_method",
        "shipping_city",
        "discount_amount",
    ),
    "order_items_raw": (
        "order_item_id",
        "order_id",
        "product_id",
        "quantity",
        "unit_price",
    ),
}

JSON_TABLE = "events_raw"
JSON_FIELD = "event_payload"

RAW_TABLES = ("customers_raw", "events_raw", "order_items_raw", "orders_raw", "products_raw")

# Usage history tables exported by the warehouse itself.
LOG_TABLES = ("query_log", "warehouse_metering", "task_runs")


def fields_schema(fields: tuple[str, ...]) -> T.StructType:
    """All-string schema for landed fields, bound by position."""
    return T.StructType([T.StructField(f, T.StringType(), True) for f in fields])


def raw_schema(table: str) -> T.StructType:
    """Schema of a raw table: its text fields, then the two lineage columns."""
    fields = CSV_FIELDS.get(table, (JSON_FIELD,) if table == JSON_TABLE else None)
    if fields is None:
        raise KeyError(f"unknown raw table {table!r}")
    schema = fields_schema(fields)
    schema = schema.add("loaded_at", T.TimestampNTZType(), True)
    return schema.add("source_file", T.StringType(), True)


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet table of a folder by name."""
    return spark.read.parquet(table_path(folder, name))


class RawTables(Mapping):
    """Lazy access to the raw and log tables kept as ``<name>.parquet`` in a folder.

    A table is opened (its files listed and footers read) only when first
    asked for, and once.
    """

    def __init__(self, spark: SparkSession, folder: str, names: tuple[str, ...] = RAW_TABLES + LOG_TABLES):
        self.spark = spark
        self.folder = folder
        self.names = names
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self.names:
            raise KeyError(name)
        if name not in self._opened:
            self._opened[name] = read_table(self.spark, self.folder, name)
        return self._opened[name]

    def __iter__(self):
        return iter(self.names)

    def __len__(self) -> int:
        return len(self.names)

    @property
    def customers(self) -> DataFrame:
        return self["customers_raw"]

    @property
    def products(self) -> DataFrame:
        return self["products_raw"]

    @property
    def orders(self) -> DataFrame:
        return self["orders_raw"]

    @property
    def order_items(self) -> DataFrame:
        return self["order_items_raw"]

    @property
    def events(self) -> DataFrame:
        return self["events_raw"]
