-- pending_order_preview: DuckDB statement of what the report returns, over the models in models.sql.
SELECT order_id, customer_id, order_date, 'INSERT' AS stream_action, false AS stream_is_update
FROM orders_raw
WHERE loaded_at > TIMESTAMP '2026-04-01 12:00:00'
ORDER BY order_id ASC NULLS LAST, loaded_at ASC, source_file ASC
LIMIT 20
