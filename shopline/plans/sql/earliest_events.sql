-- earliest_events: DuckDB statement of what the report returns, over the models in models.sql.
SELECT event_id, event_timestamp, customer_id, event_type, device, utm_source, campaign
FROM stg_events
ORDER BY event_timestamp ASC NULLS LAST, event_id ASC NULLS LAST, source_file ASC
LIMIT 20
