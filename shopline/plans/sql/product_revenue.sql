-- product_revenue: DuckDB statement of what the report returns, over the models in models.sql.
SELECT *, CAST(rank() OVER (ORDER BY revenue DESC NULLS FIRST) AS BIGINT) AS revenue_rank
FROM (
    SELECT product_id, product_name, category, brand,
        CAST(sum(gross_item_amount) AS DECIMAL(38, 2)) AS revenue,
        CAST(sum(quantity) AS DECIMAL(38, 0)) AS units_sold
    FROM fact_order_items
    WHERE product_id IS NOT NULL
    GROUP BY ALL
)
