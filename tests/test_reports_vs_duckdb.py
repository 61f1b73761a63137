"""Each report that has a DuckDB statement returns the same rows."""

from collections import Counter

import duckdb
import pytest

from shopline.plans import incremental, pipeline, recovery, reports
from shopline.plans.crosscheck import crosscheck_names, crosscheck_sql

TABLES = ("customers_raw", "products_raw", "orders_raw", "order_items_raw", "events_raw", "query_log", "warehouse_metering", "task_runs")
ORDERED = {"pending_order_preview", "kpi_reconciliation", "best_customer_segment", "most_frequent_quality_issue", "heaviest_queries", "first_revenue_days", "top_products", "earliest_events", "order_quality_issues", "customer_quality_issues",
           "quality_summary", "raw_row_counts", "staging_row_counts", "query_history", "compute_usage", "task_run_history"}


def _normalise(rows):
    return [tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in rows]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.mark.parametrize("name", crosscheck_names())
def test_report_matches_duckdb(spark, duck, folder, name):
    module = next(m for m in (reports, pipeline, recovery, incremental) if hasattr(m, name))
    got = _normalise(getattr(module, name)(spark, folder).collect())
    expected = _normalise(duck.execute(crosscheck_sql(name)).fetchall())
    if name in ORDERED:
        assert got == expected
    else:
        assert Counter(got) == Counter(expected)
