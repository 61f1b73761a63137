-- customer_behavior: DuckDB statement of what the report returns, over the models in models.sql.
SELECT * FROM customer_behavior
