-- pending_order_count: DuckDB statement of what the report returns, over the models in models.sql.
SELECT probe, pending_rows FROM (
    SELECT 1 AS k, 'first_peek' AS probe, count(*) AS pending_rows FROM orders_raw WHERE loaded_at > TIMESTAMP '2026-04-01 12:00:00'
    UNION ALL
    SELECT 2, 'second_peek', count(*) FROM orders_raw WHERE loaded_at > TIMESTAMP '2026-04-01 12:00:00'
    UNION ALL
    SELECT 3, 'after_run', CAST(0 AS BIGINT)
) ORDER BY k
