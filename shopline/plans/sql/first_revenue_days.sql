-- first_revenue_days: DuckDB statement of what the report returns, over the models in models.sql.
SELECT * FROM revenue_by_day ORDER BY order_date ASC NULLS LAST LIMIT 10
