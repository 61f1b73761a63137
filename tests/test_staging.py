import datetime as dt
from decimal import Decimal

from shopline.operators import staging
from shopline.tables import raw_schema

T1 = dt.datetime(2026, 1, 2, 1, 0)
T2 = dt.datetime(2026, 1, 3, 1, 0)


def orders(spark, rows):
    return spark.createDataFrame(rows, raw_schema("orders_raw"))


def test_latest_version_wins_by_load_time_then_file(spark):
    raw = orders(
        spark,
        [
            (" O1 ", "C1", "2026-01-01", "shipped", "card", "lyon", "1.00", T1, "orders/a.csv"),
            ("O1", "C1", "2026-01-01", " Delivered ", "card", "lyon", "2.00", T2, "orders/a.csv"),
            ("O1", "C1", "2026-01-01", "returned", "card", "lyon", "3.00", T2, "orders/b.csv"),
            ("O2", "C2", "n/a", "on_hold", "PayPal", "saint-jean", "7,25", T1, "orders/a.csv"),
        ],
    )
    got = {r["order_id"]: r for r in staging.stg_orders(raw).collect()}
    assert set(got) == {"O1", "O2"}
    assert got["O1"]["status"] == "returned" and got["O1"]["discount_amount"] == Decimal("3.00")
    assert got["O2"]["order_date"] is None and got["O2"]["discount_amount"] == Decimal("0.00")
    assert got["O2"]["payment_method"] == "paypal" and got["O2"]["shipping_city"] == "Saint-Jean"


def test_null_keys_form_one_group_and_ties_keep_a_whole_row(spark):
    raw = orders(
        spark,
        [
            (None, "C1", None, "shipped", None, None, None, T1, "orders/a.csv"),
            ("", "C2", None, "shipped", None, None, None, T2, "orders/a.csv"),
            ("NULL", "C3", None, "shipped", None, None, None, T2, "orders/a.csv"),
            ("O1", "C1", None, "shipped", None, None, "1", T1, "orders/a.csv"),
            ("O1", "C9", None, "cancelled", None, None, "2", T1, "orders/a.csv"),
        ],
    )
    rows = staging.stg_orders(raw).collect()
    assert len(rows) == 2
    nulls = [r for r in rows if r["order_id"] is None]
    assert len(nulls) == 1 and nulls[0]["customer_id"] in ("C2", "C3")
    o1 = [r for r in rows if r["order_id"] == "O1"][0]
    assert (o1["customer_id"], o1["status"]) in {("C1", "shipped"), ("C9", "cancelled")}


def test_dedup_is_idempotent(spark, data_dir):
    raw = spark.read.parquet(f"{data_dir}/sf0.001/orders_raw.parquet")
    once = staging.stg_orders(raw)
    twice = staging.stg_orders(
        once.selectExpr(
            "order_id",
            "customer_id",
            "cast(order_date as string) order_date",
            "status",
            "payment_method",
            "shipping_city",
            "cast(discount_amount as string) discount_amount",
            "loaded_at",
            "source_file",
        )
    )
    assert once.count() == twice.count()
    assert once.select("order_id").subtract(twice.select("order_id")).count() == 0


def test_superseded_rows_stale_and_ties(spark):
    raw = orders(
        spark,
        [
            ("O1", None, None, None, None, None, None, T1, "orders/a.csv"),
            (" O1", None, None, None, None, None, None, T2, "orders/b.csv"),
            ("O2", None, None, "x", None, None, None, T2, "orders/b.csv"),
            ("O2", None, None, "y", None, None, None, T2, "orders/b.csv"),
            ("O3", None, None, None, None, None, None, T2, "orders/b.csv"),
            (None, None, None, None, None, None, None, T1, "orders/a.csv"),
            ("null", None, None, None, None, None, None, T2, "orders/a.csv"),
        ],
    )
    got = sorted(
        (r["raw_key"] or "", r["reason"]) for r in staging.superseded_rows(raw, "orders_raw", "order_id").collect()
    )
    assert got == [("", "STALE"), ("O1", "STALE"), ("O2", "TIE"), ("O2", "TIE")]


def test_row_counts_are_sorted_by_name(spark, data_dir):
    raw = spark.read.parquet(f"{data_dir}/sf0.001/orders_raw.parquet")
    got = staging.row_counts({"b": raw, "a": raw.limit(3)}, "table_name").collect()
    assert [(r["table_name"], r["row_count"]) for r in got] == [("a", 3), ("b", raw.count())]
