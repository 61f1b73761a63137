-- refresh_marts: DuckDB statement of what the report returns, over the models in models.sql.
SELECT * FROM (
    SELECT 'dim_customers' AS table_name, count(*) AS row_count FROM dim_customers
    UNION ALL SELECT 'dim_products', count(*) FROM dim_products
    UNION ALL SELECT 'fact_order_items', count(*) FROM fact_order_items
    UNION ALL SELECT 'fact_orders', count(*) FROM fact_orders
) ORDER BY table_name
