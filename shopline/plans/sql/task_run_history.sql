-- task_run_history: DuckDB statement of what the report returns, over the models in models.sql.
SELECT run_id, attempt_number, task_name, state, scheduled_time, query_start_time, completed_time,
    error_code, error_message
FROM task_runs
WHERE task_name = 'AUDIT_INCOMING_ORDERS'
ORDER BY scheduled_time DESC, attempt_number DESC, run_id DESC
LIMIT 10
