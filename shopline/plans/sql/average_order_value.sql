-- average_order_value: DuckDB statement of what the report returns, over the models in models.sql.
SELECT count(*) AS completed_orders,
    CAST(sum(net_order_amount) AS DECIMAL(38, 2)) AS revenue,
    CAST(CAST((2 * CAST(sum(net_order_amount) * 100 AS HUGEINT) * 10000 + count(*)) // (2 * count(*)) AS DECIMAL(38, 0))
        * 0.000001 AS DECIMAL(38, 6)) AS average_order_value
FROM completed_orders
