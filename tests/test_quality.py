import datetime as dt
from collections import Counter

from shopline.operators import marts, quality, staging
from shopline.tables import raw_schema

T = dt.datetime(2026, 4, 9, 6, 0)


def test_rules_report_each_bad_row(spark):
    customers = spark.createDataFrame(
        [("C1", "a", "b", "ok@shop.com", "x", "FR", "Gold", None, None, T, "c.csv"),
         ("C2", "a", "b", "bad@@shop", "x", "FR", "Gold", None, None, T, "c.csv"),
         ("C3", "a", "b", None, "x", "FR", "Gold", None, None, T, "c.csv")],
        raw_schema("customers_raw"),
    )
    products = spark.createDataFrame([("P1", "s", "n", "c", "b", "1.00", "true", T, "p.csv")], raw_schema("products_raw"))
    orders = spark.createDataFrame(
        [("O1", "C1", "2026-01-01", "delivered", "card", "x", "0", T, "o.csv"),
         ("O2", "C404", "2026-01-01", "delivered", "card", "x", "999.00", T, "o.csv"),
         ("O3", None, "2026-01-01", "cancelled", "card", "x", "1.00", T, "o.csv")],
        raw_schema("orders_raw"),
    )
    items = spark.createDataFrame(
        [("I1", "O1", "P1", "2", "5.00", T, "i.csv"), ("I2", "O1", "P404", "0", "5.00", T, "i.csv"),
         ("I3", "O1", None, "1", "n/a", T, "i.csv"), ("I4", "O9", "P1", "1", "1.00", T, "i.csv")],
        raw_schema("order_items_raw"),
    )
    stg_c, stg_p = staging.stg_customers(customers), staging.stg_products(products)
    stg_o, stg_i = staging.stg_orders(orders), staging.stg_order_items(items)
    inputs = {
        "stg_orders": stg_o,
        "stg_order_items": stg_i,
        "dim_customers": marts.dim_customers(stg_c),
        "dim_products": marts.dim_products(stg_p),
        "fact_orders": marts.fact_orders(stg_o, stg_i, stg_c),
    }
    issues = Counter((r["order_id"], r["issue_type"]) for r in quality.order_quality_issues(inputs).collect())
    assert issues == Counter(
        {
            ("O2", "MISSING_CUSTOMER"): 1,
            ("O3", "MISSING_CUSTOMER"): 1,
            ("O2", "ORDER_WITH_NO_ITEMS"): 1,
            ("O3", "ORDER_WITH_NO_ITEMS"): 1,
            ("O1", "INVALID_PRODUCT"): 2,
            ("O1", "INVALID_ITEM_AMOUNT"): 2,
            ("O2", "DISCOUNT_EXCEEDS_GROSS_AMOUNT"): 1,
            ("O3", "DISCOUNT_EXCEEDS_GROSS_AMOUNT"): 1,
        }
    )
    ordered = [r["severity"] for r in quality.order_quality_issues(inputs).collect()]
    assert ordered == sorted(ordered)
    emails = [r["customer_id"] for r in quality.customer_quality_issues(inputs).collect()]
    assert emails == ["C2"]
    summary = {(r["object_checked"], r["issue_type"]): r["issue_count"] for r in quality.quality_summary(
        quality.order_quality_issues(inputs, sort=False), quality.customer_quality_issues(inputs, sort=False)).collect()}
    assert summary[("orders", "INVALID_PRODUCT")] == 2 and summary[("customers", "INVALID_EMAIL")] == 1
    assert len(summary) == 6
