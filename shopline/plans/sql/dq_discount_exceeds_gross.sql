-- dq_discount_exceeds_gross: DuckDB statement of what the report returns, over the models in models.sql.
SELECT order_id, 'DISCOUNT_EXCEEDS_GROSS_AMOUNT' AS issue_type,
    'Discount is greater than gross order amount' AS issue_description, 'MEDIUM' AS severity
FROM fact_orders
WHERE discount_amount > gross_order_amount
