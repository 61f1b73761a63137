-- dq_missing_customer: DuckDB statement of what the report returns, over the models in models.sql.
SELECT order_id, 'MISSING_CUSTOMER' AS issue_type,
    'Order customer_id does not exist in dim_customers' AS issue_description, 'HIGH' AS severity
FROM stg_orders o
WHERE NOT EXISTS (SELECT 1 FROM dim_customers c WHERE c.customer_id = o.customer_id)
