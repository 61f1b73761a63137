-- credits_by_user: DuckDB statement of what the report returns, over the models in models.sql.
SELECT m.warehouse_name, user_name, count(DISTINCT query_id) AS queries,
    sum(credits_used * coalesce(ran / total, 1)) AS credits
FROM warehouse_metering m
LEFT JOIN (
    SELECT s.warehouse_name, s.start_time, query_id, user_name, ran, sum(ran) OVER (PARTITION BY s.warehouse_name, s.start_time) AS total
    FROM (
        SELECT h.warehouse_name, h.start_time, query_id, user_name,
            epoch_us(least(q.end_time, h.end_time)) - epoch_us(greatest(q.start_time, h.start_time)) AS ran
        FROM warehouse_metering h
        JOIN (SELECT * FROM query_log QUALIFY row_number() OVER (PARTITION BY query_id ORDER BY end_time DESC NULLS LAST) = 1) q
            ON q.warehouse_name = h.warehouse_name AND q.start_time < h.end_time AND q.end_time > h.start_time AND q.end_time > q.start_time
    ) s
) USING (warehouse_name, start_time)
GROUP BY ALL
