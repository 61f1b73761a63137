-- campaign_revenue: DuckDB statement of what the report returns, over the models in models.sql.
SELECT utm_source, campaign, count(*) AS orders, CAST(sum(net_order_amount) AS DECIMAL(38, 2)) AS revenue,
    CAST(round(CAST(sum(net_order_amount) AS DECIMAL(38, 10)) / count(*), 6) AS DECIMAL(38, 6)) AS average_order_value
FROM (SELECT DISTINCT order_id, utm_source, campaign FROM stg_events WHERE event_type = 'purchase')
JOIN fact_orders USING (order_id)
WHERE status NOT IN ('cancelled', 'returned')
GROUP BY utm_source, campaign
