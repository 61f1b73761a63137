-- time_travel_counts: DuckDB statement of what the report returns, over the models in models.sql.
SELECT count(*) AS rows_before_delete,
    count(*) FILTER (WHERE status IS DISTINCT FROM 'cancelled') AS rows_after_delete,
    count(*) AS rows_before_using_history,
    count(*) AS restored_rows
FROM fact_orders
