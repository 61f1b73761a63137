-- segment_behavior_revenue: DuckDB statement of what the report returns, over the models in models.sql.
SELECT b.customer_segment,
    count(*) AS customers,
    CAST(sum(b.product_views) AS BIGINT) AS product_views,
    CAST(sum(b.add_to_cart_events) AS BIGINT) AS add_to_cart_events,
    CAST(sum(b.purchase_events) AS BIGINT) AS purchase_events,
    CAST(sum(o.net_order_amount) AS DECIMAL(38, 2)) AS known_order_revenue
FROM customer_behavior b
LEFT JOIN completed_orders o ON o.customer_id = b.customer_id
GROUP BY b.customer_segment
