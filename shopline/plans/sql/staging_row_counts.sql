-- staging_row_counts: DuckDB statement of what the report returns, over the models in models.sql.
SELECT * FROM (
    SELECT 'stg_customers' AS model_name, count(*) AS row_count FROM stg_customers
    UNION ALL SELECT 'stg_order_items', count(*) FROM stg_order_items
    UNION ALL SELECT 'stg_orders', count(*) FROM stg_orders
    UNION ALL SELECT 'stg_products', count(*) FROM stg_products
) ORDER BY model_name
