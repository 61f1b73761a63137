-- superseded_raw_rows: DuckDB statement of what the report returns, over the models in models.sql.
SELECT table_name, raw_key, loaded_at, source_file,
    CASE WHEN loaded_at < top_loaded_at OR (loaded_at = top_loaded_at AND source_file < top_source_file) THEN 'STALE'
         ELSE 'TIE' END AS reason
FROM (
    SELECT *,
        max(loaded_at) OVER (PARTITION BY table_name, k) AS top_loaded_at,
        max(source_file) FILTER (WHERE is_top_load) OVER (PARTITION BY table_name, k) AS top_source_file
    FROM (
        SELECT *, loaded_at = max(loaded_at) OVER (PARTITION BY table_name, k) AS is_top_load
        FROM (
            SELECT 'customers_raw' AS table_name, customer_id AS raw_key, loaded_at, source_file FROM customers_raw
            UNION ALL SELECT 'products_raw', product_id, loaded_at, source_file FROM products_raw
            UNION ALL SELECT 'orders_raw', order_id, loaded_at, source_file FROM orders_raw
            UNION ALL SELECT 'order_items_raw', order_item_id, loaded_at, source_file FROM order_items_raw
        ) r, LATERAL (SELECT CASE WHEN trim(raw_key, ' ') IN ('', 'NULL', 'null') THEN NULL ELSE trim(raw_key, ' ') END AS k)
    )
)
QUALIFY NOT (loaded_at = top_loaded_at AND source_file = top_source_file
    AND count(*) OVER (PARTITION BY table_name, k, loaded_at, source_file) = 1)
