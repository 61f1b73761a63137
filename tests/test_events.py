import datetime as dt
import json
from decimal import Decimal

from shopline.operators import events, marts, staging
from shopline.tables import raw_schema

T = dt.datetime(2026, 4, 9, 6, 0)


def events_raw(spark, payloads):
    return spark.createDataFrame([(p, T, "events/e.jsonl") for p in payloads], raw_schema("events_raw"))


def test_fields_are_taken_as_written(spark):
    doc = {
        "event_id": "E1",
        "event_timestamp": "2026-01-05T10:00:00+01:00",
        "customer_id": " C1 ",
        "session_id": 7,
        "event_type": "Purchase",
        "context": {"utm_source": "mail", "campaign": None},
        "items": [],
    }
    rows = events.stg_events(
        events_raw(spark, [json.dumps(doc), "[1, 2]", '{"event_id": null, "context": null}'])
    ).collect()
    first = rows[0]
    assert first["customer_id"] == " C1 " and first["session_id"] == "7" and first["event_type"] == "Purchase"
    assert first["event_timestamp"] == dt.datetime(2026, 1, 5, 10, 0)
    assert first["utm_source"] == "mail" and first["campaign"] is None
    assert first["raw_event_payload"] == json.dumps(doc)
    assert rows[1]["event_id"] is None and rows[2]["utm_source"] is None
    assert len(rows) == 3


def test_numbers_are_taken_as_written(spark):
    payload = r'{"event_id": 12.50, "page": "a \"5\" b: 7.10, c", "session_id": 1e2, "order_id": -0.0, "context": {"campaign": 1.0}, "items": [{"product_id": 7.10, "quantity": 2, "unit_price": 3.50}]}'
    row = events.stg_events(events_raw(spark, [payload])).first()
    assert (row["event_id"], row["session_id"], row["order_id"], row["campaign"], row["page"]) == ("12.50", "1e2", "-0.0", "1.0", 'a "5" b: 7.10, c')
    assert row["raw_event_payload"] == payload
    item = events.stg_event_items(events_raw(spark, [payload])).first()
    assert (item["event_id"], item["product_id"], item["quantity"], item["unit_price"]) == ("12.50", "7.10", Decimal(2), Decimal("3.50"))


def test_an_order_counts_once_for_each_campaign(spark):
    purchase = lambda order, source, kind="purchase": json.dumps({"event_type": kind, "order_id": order, "context": {"utm_source": source, "campaign": "c"}})
    payloads = [purchase("O1", "mail"), purchase("O1", "mail"), purchase("O1", None), purchase("O2", "mail"), purchase("O3", "mail"),
                purchase("O4", "mail", "Purchase"), purchase(None, "mail"), purchase("O9", "web")]
    orders = spark.createDataFrame([("O1", "shipped", Decimal("10.00")), ("O2", "delivered", Decimal("5.01")), ("O3", "cancelled", Decimal(7)), ("O4", "shipped", Decimal(1)),
                                    (None, "shipped", Decimal(1))], "order_id string, status string, net_order_amount decimal(38,2)")
    found = {(r["utm_source"], r["orders"], r["revenue"], r["average_order_value"])
             for r in events.campaign_revenue(events.stg_events(events_raw(spark, payloads)), orders).collect()}
    assert found == {("mail", 2, Decimal("15.01"), Decimal("7.505")), (None, 1, Decimal("10.00"), Decimal("10"))}


def test_items_flatten_only_arrays(spark):
    payloads = [
        json.dumps({"event_id": "E1", "items": [{"product_id": "P1", "quantity": 2, "unit_price": 3.5},
                                                {"product_id": "P2", "quantity": "2.5", "unit_price": "1.005"},
                                                {"product_id": "P3", "quantity": "two", "unit_price": None}]}),
        json.dumps({"event_id": "E2", "items": []}),
        json.dumps({"event_id": "E3", "items": None}),
        json.dumps({"event_id": "E4"}),
        json.dumps({"event_id": "E5", "items": {"product_id": "P1"}}),
        json.dumps({"event_id": "E6", "items": [{"product_id": "P9", "unit_price": 123456789}]}),
    ]
    got = sorted(
        (r["event_id"], r["item_index"], r["product_id"], r["quantity"], r["unit_price"])
        for r in events.stg_event_items(events_raw(spark, payloads)).collect()
    )
    assert got == [
        ("E1", 0, "P1", Decimal(2), Decimal("3.50")),
        ("E1", 1, "P2", Decimal(3), Decimal("1.01")),
        ("E1", 2, "P3", None, None),
        ("E6", 0, "P9", None, None),
    ]


def test_json_numbers_keep_their_value_and_strings_are_not_parsed(spark):
    payloads = [
        '{"event_id": "E1", "items": [{"unit_price": 12345678.9}, {"unit_price": 0.0005}, {"unit_price": 99999999.99}]}',
        '{"event_id": "E2", "items": "[{\\"product_id\\": \\"P1\\"}]", "context": "{\\"utm_source\\": \\"mail\\"}"}',
    ]
    raw = events_raw(spark, payloads)
    assert [(r["event_id"], r["unit_price"]) for r in events.stg_event_items(raw).orderBy("item_index").collect()] == [
        ("E1", Decimal("12345678.90")), ("E1", Decimal("0.00")), ("E1", Decimal("99999999.99"))]
    assert [(r["event_id"], r["utm_source"]) for r in events.stg_events(raw).orderBy("event_id").collect()] == [("E1", None), ("E2", None)]


def _dim(spark, rows):
    raw = spark.createDataFrame(
        [(cid, "ann", "lee", "a@b.com", "lyon", "FR", seg, "2024-01-01", "yes", T, "customers/c.csv") for cid, seg in rows],
        raw_schema("customers_raw"),
    )
    return marts.dim_customers(staging.stg_customers(raw))


def test_customer_behavior_counts_every_dimension_row(spark):
    dim = _dim(spark, [("C1", "Gold"), ("C2", "Gold"), (None, "Basic")])
    evts = events.stg_events(
        events_raw(
            spark,
            [
                json.dumps({"event_id": "E1", "customer_id": "C1", "event_type": "product_view", "session_id": "S1",
                            "event_timestamp": "2026-01-01T00:00:00"}),
                json.dumps({"event_id": "E1", "customer_id": "C1", "event_type": "product_view", "session_id": "S1",
                            "event_timestamp": "2026-01-01T00:00:00"}),
                json.dumps({"event_id": "E2", "customer_id": "C1", "event_type": "Purchase", "session_id": "S2",
                            "event_timestamp": "2026-01-03T00:00:00"}),
                json.dumps({"event_id": None, "customer_id": "C1", "event_type": "add_to_cart"}),
                json.dumps({"event_id": "E9", "customer_id": "C404", "event_type": "purchase"}),
                json.dumps({"event_id": "E8", "customer_id": None, "event_type": "purchase"}),
            ],
        )
    )
    got = {r["customer_id"]: r for r in events.customer_behavior(dim, evts).collect()}
    c1 = got["C1"]
    assert (c1["total_events"], c1["product_views"], c1["add_to_cart_events"], c1["purchase_events"], c1["sessions"]) == (3, 2, 1, 0, 2)
    assert c1["first_event_at"] == dt.datetime(2026, 1, 1) and c1["last_event_at"] == dt.datetime(2026, 1, 3)
    assert got["C2"]["total_events"] == 0 and got["C2"]["first_event_at"] is None
    assert got[None]["total_events"] == 0


def test_segment_behavior_fan_out_repeats_counts_per_completed_order(spark):
    behavior = spark.createDataFrame(
        [("C1", "Gold", "x", 4, 2, 1, 1, 1, None, None), ("C2", "Gold", "x", 1, 1, 0, 0, 1, None, None),
         ("C3", None, "x", 0, 0, 0, 0, 0, None, None)],
        "customer_id string, customer_segment string, city string, total_events long, product_views long, "
        "add_to_cart_events long, purchase_events long, sessions long, first_event_at timestamp_ntz, last_event_at timestamp_ntz",
    )
    fact = spark.createDataFrame(
        [("O1", "C1", "delivered", Decimal("10.00")), ("O2", "C1", "processing", Decimal("5.00")),
         ("O3", "C1", "cancelled", Decimal("7.00")), ("O4", "C3", None, Decimal("1.00"))],
        "order_id string, customer_id string, status string, net_order_amount decimal(38,2)",
    )
    fan = {r["customer_segment"]: r for r in events.segment_behavior_revenue(behavior, fact, fan_out=True).collect()}
    per = {r["customer_segment"]: r for r in events.segment_behavior_revenue(behavior, fact, fan_out=False).collect()}
    assert (fan["Gold"]["customers"], fan["Gold"]["product_views"]) == (3, 2 * 2 + 1)
    assert (per["Gold"]["customers"], per["Gold"]["product_views"]) == (2, 3)
    assert fan["Gold"]["known_order_revenue"] == per["Gold"]["known_order_revenue"] == Decimal("15.00")
    assert fan[None]["known_order_revenue"] is None and fan[None]["customers"] == 1
