-- kpi_reconciliation: DuckDB statement of what the report returns, over the models in models.sql.
SELECT source, CAST(order_count AS BIGINT) AS order_count, CAST(revenue AS DECIMAL(38, 2)) AS revenue,
    order_count = max(order_count) FILTER (WHERE source = 'average_order_value') OVER ()
    AND revenue = max(revenue) FILTER (WHERE source = 'average_order_value') OVER () AS agrees
FROM (
    SELECT 'average_order_value' AS source, count(*) AS order_count, sum(net_order_amount) AS revenue
    FROM completed_orders
    UNION ALL
    SELECT 'customer_segment_kpis', sum(n), sum(revenue) FROM (
        SELECT count(*) AS n, sum(net_order_amount) AS revenue
        FROM completed_orders GROUP BY coalesce(customer_segment, 'Unknown'))
    UNION ALL
    SELECT 'revenue_by_day', sum(n), sum(revenue) FROM (
        SELECT count(*) AS n, sum(net_order_amount) AS revenue FROM completed_orders GROUP BY order_date)
    UNION ALL
    SELECT 'running_revenue', sum(n), sum(revenue) FROM (
        SELECT count(*) AS n, sum(net_order_amount) AS revenue FROM completed_orders GROUP BY order_date)
)
ORDER BY source
