-- query_history: DuckDB statement of what the report returns, over the models in models.sql.
SELECT start_time, query_type, execution_status, warehouse_name,
    CAST(total_elapsed_time / 1000 AS DECIMAL(20, 3)) AS elapsed_seconds,
    bytes_scanned, rows_produced, query_text
FROM (
    SELECT DISTINCT * FROM query_log
    QUALIFY row_number() OVER (PARTITION BY query_id ORDER BY end_time DESC NULLS LAST) = 1
)
WHERE user_name = 'ETL_SERVICE' AND warehouse_name = 'SHOP_WH'
    AND end_time >= TIMESTAMP '2026-04-08 08:00:00' AND end_time <= TIMESTAMP '2026-04-08 16:00:00'
ORDER BY start_time DESC, query_id ASC
LIMIT 50
