-- dq_order_with_no_items: DuckDB statement of what the report returns, over the models in models.sql.
SELECT order_id, 'ORDER_WITH_NO_ITEMS' AS issue_type,
    'Order has no order item rows' AS issue_description, 'HIGH' AS severity
FROM stg_orders o
WHERE NOT EXISTS (SELECT 1 FROM stg_order_items i WHERE i.order_id = o.order_id)
