-- first_event_items: DuckDB statement of what the report returns, over the models in models.sql.
SELECT * FROM stg_event_items
ORDER BY event_id ASC NULLS LAST, item_index ASC
LIMIT 20
