"""Keeping the marts up to date with what was loaded, without rebuilding them.

The marts are partitioned by ranges of their keys. New raw rows lead to the keys
they can affect: their own, the lines of a changed product, the orders of a
changed line or customer. Only these rows are computed anew, and only partitions
in which one of them differs are written.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopline.functions import clean_text
from shopline.functions.clock import local_timestamp
from shopline.operators import marts, staging
from shopline.plans.models import RetailModels
from shopline.session import new_work_folder
from shopline.warehouse import Warehouse

MART_KEYS = {"dim_customers": "customer_id", "dim_products": "product_id", "fact_order_items": "order_item_id", "fact_orders": "order_id"}
RANGE = "key_range"
#: Keys that differ in so many last characters only share a partition: a thousand numbered ones, ten thousand and so on.
RANGE_CHARS = (3, 4, 5, 6, 8, 12, 16, 24, 32)
#: A mart has about so many partitions at most when it is built, as each costs time however few rows it has.
MAX_RANGES = 1000


def _range_of(key: str, chars: int) -> Column:
    """The partition of a key: 'k' and the key without its last characters; short and missing keys share one."""
    return F.concat(F.lit("k"), F.coalesce(F.left(key, F.greatest(F.length(key) - chars, F.lit(0))), F.lit("")))


def _raw(warehouse: Warehouse) -> dict[str, DataFrame]:
    return {table: warehouse.table("raw", table) for table in staging.KEY_OF}


def fitting_range_chars(raw: dict[str, DataFrame]) -> int:
    """The smallest of ``RANGE_CHARS`` that leaves no table with more than ``MAX_RANGES`` ranges of keys."""
    keys = reduce(DataFrame.unionByName, (rows.select(F.lit(table).alias("table"), clean_text(staging.KEY_OF[table]).alias("key")) for table, rows in raw.items()))
    counts = keys.groupBy("table").agg(*(F.approx_count_distinct(_range_of("key", chars)).alias(str(chars)) for chars in RANGE_CHARS)).collect()
    return next((chars for chars in RANGE_CHARS if all(row[str(chars)] <= MAX_RANGES for row in counts)), RANGE_CHARS[-1])


def build_updatable_marts(warehouse: Warehouse, through: dt.datetime | str | None = None, range_chars: int | None = None) -> None:
    """Build the four marts from the raw rows loaded until ``through`` (all, if not given), so that ``MartUpdate`` can carry on from there.

    Keys that differ in their last ``range_chars`` characters only share a partition; if not given, the number follows the size of the tables.
    """
    raw = _raw(warehouse)
    range_chars = fitting_range_chars(raw) if range_chars is None else range_chars
    if through is None:
        through = _last_load(raw)
    models = RetailModels({table: rows.where(F.col("loaded_at") <= local_timestamp(through)) for table, rows in raw.items()})
    built = {("marts", name): getattr(models, name).withColumn(RANGE, _range_of(key, range_chars)) for name, key in MART_KEYS.items()}
    warehouse.replace_all(built, partition_by=RANGE)
    warehouse.record("marts current", [("marts", str(range_chars), str(through))])


def _last_load(raw: dict[str, DataFrame]) -> dt.datetime:
    """The latest load time of any raw row."""
    return max(filter(None, (rows.agg(F.max("loaded_at")).first()[0] for rows in raw.values())), default=dt.datetime(1970, 1, 1))


def _among(rows: DataFrame, column: Column, keys: DataFrame, how: str = "left_semi") -> DataFrame:
    """The rows whose value is one of ``keys`` (or, with ``left_anti``, isn't). NULL is a key like any other."""
    keys = keys.select(F.col(keys.columns[0]).alias("_wanted")).distinct()
    return rows.join(keys, column.eqNullSafe(F.col("_wanted")), how)


class MartUpdate:
    """One update of a warehouse's marts from the raw rows loaded since the last one."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        last = warehouse.log().where("event = 'marts current'").orderBy(F.desc("entry")).first()
        if last is None:
            raise LookupError("build the marts with build_updatable_marts first")
        self.since, self.range_chars = last["value"], int(last["name"])
        self.raw = _raw(warehouse)
        self.folder = new_work_folder(warehouse.spark, "mart-update")

    def mart(self, name: str) -> DataFrame:
        return self.warehouse.table("marts", name).drop(RANGE)

    def _new_keys(self, table: str) -> DataFrame:
        rows = self.raw[table].where(F.col("loaded_at") > local_timestamp(self.since))
        return rows.select(clean_text(staging.KEY_OF[table]).alias("key"))

    def _versions(self, table: str, keys: DataFrame) -> DataFrame:
        """All raw versions of some keys, from which staging takes the latest."""
        return _among(self.raw[table], clean_text(staging.KEY_OF[table]), keys)

    def _stored(self, rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{self.folder}/{name}")
        return self.warehouse.spark.read.parquet(f"{self.folder}/{name}")

    def _outdated(self, fact: str, link: str, dimension: str, copied: tuple[str, ...], loaded: DataFrame) -> DataFrame:
        """Keys of the fact's rows that carry other values than the dimension, of which ``loaded`` rows are new."""
        rows = _among(self.mart(fact), F.col(link), loaded)
        now = self.mart(dimension).select(F.col(link).alias("_link"), *(F.col(c).alias(f"_{c}") for c in copied))
        differs = reduce(lambda a, b: a | b, (~F.col(c).eqNullSafe(F.col(f"_{c}")) for c in copied))
        return rows.join(now, rows[link] == now["_link"]).where(differs).select(F.col(MART_KEYS[fact]).alias("key"))

    def _apply(self, name: str, computed: DataFrame) -> tuple[str, int, int, int]:
        """Bring a mart's computed rows into it; returns how many were added, changed and left alone."""
        key, mart = MART_KEYS[name], self.mart(name)
        total = mart.count()
        old = mart.select(*(F.col(c).alias(f"_{c}") for c in mart.columns), F.lit(True).alias("_there"))
        differs = reduce(lambda a, b: a | b, (~F.col(c).eqNullSafe(F.col(f"_{c}")) for c in mart.columns if c != key))
        joined = computed.join(old, F.col(key).eqNullSafe(F.col(f"_{key}")), "left").where(F.col("_there").isNull() | differs)
        changes = self._stored(joined.select(*mart.columns, _range_of(key, self.range_chars).alias(RANGE), F.col("_there").isNull().alias("added")), name)
        added, changed = changes.agg(F.count_if("added"), F.count_if(~F.col("added"))).first()
        if added + changed:
            stored = self.warehouse.table("marts", name)
            beside = _among(_among(stored, F.col(RANGE), changes.select(RANGE)), F.col(key), changes.select(key), "left_anti")
            merged = self._stored(changes.select(*stored.columns).unionByName(beside.select(*stored.columns)), f"{name}-partitions")
            self.warehouse.replace_partitions(merged, "marts", name)
        return name, added, changed, total - changed

    def run(self) -> DataFrame:
        """Update the marts; returns ``table_name`` and its rows added, changed and unchanged.

        A run that ends early is completed by the next, which starts from the same raw rows.
        """
        through = _last_load(self.raw)
        if str(through) <= str(self.since):
            report = [(name, 0, 0, self.mart(name).count()) for name in MART_KEYS]
        else:
            report = self._update()
            self.warehouse.record("marts current", [("marts", str(self.range_chars), str(through))])
        return self.warehouse.spark.createDataFrame(report, "table_name string, rows_added bigint, rows_changed bigint, rows_unchanged bigint")

    def _update(self) -> list[tuple[str, int, int, int]]:
        new = {table: self._new_keys(table) for table in staging.KEY_OF}
        report = [
            self._apply("dim_customers", marts.dim_customers(staging.stg_customers(self._versions("customers_raw", new["customers_raw"])))),
            self._apply("dim_products", marts.dim_products(staging.stg_products(self._versions("products_raw", new["products_raw"])))),
        ]
        # Affected rows are found from the raw rows and the marts as they are, so a repeated run finds them again.
        of_product = self._outdated("fact_order_items", "product_id", "dim_products", ("category", "brand", "product_name"), new["products_raw"])
        line_keys = self._stored(new["order_items_raw"].unionByName(of_product).distinct(), "line-keys")
        lines = self._versions("order_items_raw", line_keys)
        report.append(self._apply("fact_order_items", marts.fact_order_items(staging.stg_order_items(lines), self.mart("dim_products"))))

        of_line = lines.select(clean_text("order_id").alias("key"))  # a corrected line may have left another order
        of_customer = self._outdated("fact_orders", "customer_id", "dim_customers", ("customer_segment",), new["customers_raw"])
        order_keys = self._stored(new["orders_raw"].unionByName(of_line).unionByName(of_customer).distinct(), "order-keys")
        orders = marts.fact_orders(
            staging.stg_orders(self._versions("orders_raw", order_keys)),
            _among(self.mart("fact_order_items"), F.col("order_id"), order_keys), self.mart("dim_customers"))
        return [*report, self._apply("fact_orders", orders)]
