-- appended_orders: DuckDB statement of what the report returns, over the models in models.sql.
SELECT order_id, customer_id, order_date, status, payment_method, shipping_city, discount_amount,
    loaded_at, source_file, 'INSERT' AS stream_action, false AS stream_is_update
FROM orders_raw
WHERE loaded_at > TIMESTAMP '2026-04-01 12:00:00'
