-- running_revenue: DuckDB statement of what the report returns, over the models in models.sql.
SELECT order_date, revenue,
    CAST(sum(revenue) OVER (ORDER BY order_date ASC NULLS LAST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
        AS DECIMAL(38, 2)) AS running_revenue
FROM revenue_by_day
