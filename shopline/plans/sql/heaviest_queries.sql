-- heaviest_queries: DuckDB statement of what the report returns, over the models in models.sql.
SELECT query_id, user_name, warehouse_name, query_type, execution_status, start_time,
    CAST(total_elapsed_time / 1000 AS DECIMAL(20, 3)) AS elapsed_seconds, bytes_scanned
FROM (
    SELECT DISTINCT query_id, end_time, user_name, warehouse_name, query_type, execution_status, start_time,
        total_elapsed_time, bytes_scanned
    FROM query_log
    QUALIFY row_number() OVER (PARTITION BY query_id ORDER BY end_time DESC NULLS LAST, user_name, warehouse_name,
        query_type, execution_status, start_time, total_elapsed_time, bytes_scanned) = 1
)
ORDER BY bytes_scanned DESC, query_id
LIMIT 10
