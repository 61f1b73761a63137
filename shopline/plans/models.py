"""The model graph: raw tables to staging, marts, KPIs, events and quality issues.

``RetailModels`` wires the pure DataFrame functions together once. Every model
is a lazy DataFrame; nothing runs until a report is written or collected, so
Catalyst sees a whole report at once and prunes the columns and rows it does
not need all the way down to the raw scans.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property

from pyspark.sql import DataFrame

from shopline.operators import events, kpis, marts, quality, staging
from shopline.session import new_work_folder


STAGING_NAMES = ("stg_customers", "stg_order_items", "stg_orders", "stg_products")
QUALITY_INPUTS = ("stg_orders", "stg_order_items", "dim_customers", "dim_products", "fact_orders")


class _ModelInputs(Mapping):
    """Models by name, each built only when a rule asks for it."""

    def __init__(self, models: RetailModels, names: tuple[str, ...]):
        self._models = models
        self._names = names

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._names:
            raise KeyError(name)
        return getattr(self._models, name)

    def __iter__(self):
        return iter(self._names)

    def __len__(self) -> int:
        return len(self._names)


class RetailModels:
    """All derived models of one set of raw tables (or of stored marts, when given).

    ``reuse`` names the staging models and facts a report reads several times
    (``True`` for all of them). Each is computed once and written to the
    shared work folder the first time it is used, so the report does not
    repeat its dedup shuffle (the quality rules read the staged orders three
    times and the staged lines four); the written table also cuts the lineage
    that a recomputation after a lost executor would replay.
    """

    def __init__(
        self,
        raw: Mapping[str, DataFrame],
        stored_marts: Mapping[str, DataFrame] | None = None,
        reuse: bool | Collection[str] = False,
    ):
        self.raw = raw
        self.stored = dict(stored_marts or {})
        self.reuse = reuse
        self._folder: str | None = None

    def with_stored_marts(self, stored_marts: Mapping[str, DataFrame]) -> RetailModels:
        """The same graph reading its marts from stored tables, sharing staging already computed."""
        other = RetailModels(self.raw, stored_marts, self.reuse)
        other._folder = self._folder
        for name in STAGING_NAMES + ("stg_events", "stg_event_items"):
            if name in self.__dict__:
                other.__dict__[name] = self.__dict__[name]
        return other

    def prepare(self, *names: str) -> RetailModels:
        """Build the named models now, independent ones as concurrent Spark jobs.

        Only the models named in ``reuse`` are built: the staging models do not
        depend on each other, so their dedup jobs run side by side instead of
        one after another; facts are built after the staging models they read.
        """
        staged = [n for n in names if n in STAGING_NAMES and n not in self.__dict__ and self._reused(n)]
        if self._folder is None and staged:
            self._folder = new_work_folder(self.raw["orders_raw"].sparkSession, "models")
        if staged:
            with ThreadPoolExecutor(max_workers=len(staged)) as pool:
                for name, df in zip(staged, pool.map(lambda n: getattr(self, n), staged)):
                    self.__dict__[name] = df
        for name in names:
            if name not in STAGING_NAMES and self._reused(name):
                getattr(self, name)
        return self

    def _reused(self, name: str) -> bool:
        return self.reuse is True or (not isinstance(self.reuse, bool) and name in self.reuse)

    def _shared(self, df: DataFrame, name: str) -> DataFrame:
        """With ``reuse``, write the model once as Parquet under the shared folder and read it back.

        One job computes and stores it; every later reader scans the stored
        columns it needs, with pushdown, and never replays the dedup.
        """
        if not self._reused(name):
            return df
        spark = df.sparkSession
        if self._folder is None:
            self._folder = new_work_folder(spark, "models")
        path = f"{self._folder}/{name}"
        df.write.mode("errorifexists").parquet(path)
        return spark.read.parquet(path)

    # staging -------------------------------------------------------------
    @cached_property
    def stg_customers(self) -> DataFrame:
        return self._shared(staging.stg_customers(self.raw["customers_raw"]), "stg_customers")

    @cached_property
    def stg_products(self) -> DataFrame:
        return self._shared(staging.stg_products(self.raw["products_raw"]), "stg_products")

    @cached_property
    def stg_orders(self) -> DataFrame:
        return self._shared(staging.stg_orders(self.raw["orders_raw"]), "stg_orders")

    @cached_property
    def stg_order_items(self) -> DataFrame:
        return self._shared(staging.stg_order_items(self.raw["order_items_raw"]), "stg_order_items")

    @cached_property
    def stg_events(self) -> DataFrame:
        return events.stg_events(self.raw["events_raw"])

    @cached_property
    def stg_event_items(self) -> DataFrame:
        return events.stg_event_items(self.raw["events_raw"])

    def staging_models(self) -> dict[str, DataFrame]:
        return {
            "stg_customers": self.stg_customers,
            "stg_order_items": self.stg_order_items,
            "stg_orders": self.stg_orders,
            "stg_products": self.stg_products,
        }

    # marts -----------------------------------------------------------------
    def _mart(self, name: str, build) -> DataFrame:
        return self.stored[name] if name in self.stored else build()

    @cached_property
    def dim_customers(self) -> DataFrame:
        return self._mart("dim_customers", lambda: marts.dim_customers(self.stg_customers))

    @cached_property
    def dim_products(self) -> DataFrame:
        return self._mart("dim_products", lambda: marts.dim_products(self.stg_products))

    @cached_property
    def fact_order_items(self) -> DataFrame:
        return self._mart(
            "fact_order_items", lambda: self._shared(marts.fact_order_items(self.stg_order_items, self.stg_products), "fact_order_items")
        )

    @cached_property
    def fact_orders(self) -> DataFrame:
        return self._mart(
            "fact_orders",
            lambda: self._shared(
                marts.fact_orders(self.stg_orders, self.stg_order_items, self.stg_customers), "fact_orders"
            ),
        )

    @cached_property
    def order_amounts(self) -> DataFrame:
        """The order fact without segments, so without reading customers; a stored fact serves as it is."""
        if "fact_orders" in self.stored or self._reused("fact_orders"):
            return self.fact_orders
        return marts.order_amounts(self.stg_orders, self.stg_order_items)

    @cached_property
    def order_item_rollup(self) -> DataFrame:
        return marts.order_item_rollup(self.stg_order_items)

    # KPIs ------------------------------------------------------------------
    @cached_property
    def revenue_by_day(self) -> DataFrame:
        return kpis.revenue_by_day(self.order_amounts)

    @cached_property
    def product_revenue(self) -> DataFrame:
        return kpis.product_revenue(self.fact_order_items)

    @cached_property
    def customer_segment_kpis(self) -> DataFrame:
        return kpis.customer_segment_kpis(self.fact_orders)

    @cached_property
    def average_order_value(self) -> DataFrame:
        return kpis.average_order_value(self.order_amounts)

    @cached_property
    def running_revenue(self) -> DataFrame:
        return kpis.running_revenue(self.revenue_by_day)

    # events ----------------------------------------------------------------
    @cached_property
    def customer_behavior(self) -> DataFrame:
        return events.customer_behavior(self.dim_customers, self.stg_events)

    @cached_property
    def campaign_revenue(self) -> DataFrame:
        return events.campaign_revenue(self.stg_events, self.order_amounts)

    # quality ---------------------------------------------------------------
    def quality_inputs(self) -> Mapping[str, DataFrame]:
        """The rules' inputs by name, built on first use."""
        return _ModelInputs(self, QUALITY_INPUTS)

    def order_quality_issues(self, sort: bool = True) -> DataFrame:
        return quality.order_quality_issues(self.quality_inputs(), sort=sort)

    def customer_quality_issues(self, sort: bool = True) -> DataFrame:
        return quality.customer_quality_issues(self.quality_inputs(), sort=sort)

    def quality_summary(self) -> DataFrame:
        return quality.quality_summary(self.order_quality_issues(sort=False), self.customer_quality_issues(sort=False))
