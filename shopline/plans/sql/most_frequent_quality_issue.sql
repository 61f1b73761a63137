-- most_frequent_quality_issue: DuckDB statement of what the report returns, over the models in models.sql.
SELECT * FROM (
SELECT * FROM (
    SELECT 'orders' AS object_checked, issue_type, severity, count(*) AS issue_count
    FROM (
    SELECT order_id, 'MISSING_CUSTOMER' AS issue_type, 'Order customer_id does not exist in dim_customers' AS issue_description, 'HIGH' AS severity
    FROM stg_orders o WHERE NOT EXISTS (SELECT 1 FROM dim_customers c WHERE c.customer_id = o.customer_id)
    UNION ALL
    SELECT order_id, 'ORDER_WITH_NO_ITEMS', 'Order has no order item rows', 'HIGH'
    FROM stg_orders o WHERE NOT EXISTS (SELECT 1 FROM stg_order_items i WHERE i.order_id = o.order_id)
    UNION ALL
    SELECT order_id, 'INVALID_PRODUCT', 'Order item product_id does not exist in dim_products', 'MEDIUM'
    FROM stg_order_items i WHERE NOT EXISTS (SELECT 1 FROM dim_products p WHERE p.product_id = i.product_id)
    UNION ALL
    SELECT order_id, 'INVALID_ITEM_AMOUNT', 'Order item has zero/negative quantity or price', 'MEDIUM'
    FROM stg_order_items WHERE coalesce(quantity, 0) <= 0 OR coalesce(unit_price, 0) <= 0
    UNION ALL
    SELECT order_id, 'DISCOUNT_EXCEEDS_GROSS_AMOUNT', 'Discount is greater than gross order amount', 'MEDIUM'
    FROM fact_orders WHERE discount_amount > gross_order_amount
) GROUP BY ALL
    UNION ALL
    SELECT 'customers', 'INVALID_EMAIL', 'LOW', count(*) FROM dim_customers WHERE is_valid_email = false HAVING count(*) > 0
) ORDER BY object_checked, severity, issue_type
)
ORDER BY issue_count DESC, object_checked, issue_type
LIMIT 1
