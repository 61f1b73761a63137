-- compute_usage: DuckDB statement of what the report returns, over the models in models.sql.
SELECT start_time, end_time, warehouse_name, credits_used, credits_used_compute, credits_used_cloud_services
FROM warehouse_metering
WHERE warehouse_name = 'SHOP_WH'
    AND start_time >= TIMESTAMP '2026-04-06 16:00:00' AND start_time <= TIMESTAMP '2026-04-08 16:00:00'
ORDER BY start_time DESC
