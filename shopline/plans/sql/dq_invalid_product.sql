-- dq_invalid_product: DuckDB statement of what the report returns, over the models in models.sql.
SELECT order_id, 'INVALID_PRODUCT' AS issue_type,
    'Order item product_id does not exist in dim_products' AS issue_description, 'MEDIUM' AS severity
FROM stg_order_items i
WHERE NOT EXISTS (SELECT 1 FROM dim_products p WHERE p.product_id = i.product_id)
