-- dq_invalid_item_amount: DuckDB statement of what the report returns, over the models in models.sql.
SELECT order_id, 'INVALID_ITEM_AMOUNT' AS issue_type,
    'Order item has zero/negative quantity or price' AS issue_description, 'MEDIUM' AS severity
FROM stg_order_items
WHERE coalesce(quantity, 0) <= 0 OR coalesce(unit_price, 0) <= 0
