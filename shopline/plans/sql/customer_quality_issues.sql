-- customer_quality_issues: DuckDB statement of what the report returns, over the models in models.sql.
SELECT customer_id, 'INVALID_EMAIL' AS issue_type,
    'Email does not match a basic email pattern' AS issue_description, 'LOW' AS severity
FROM dim_customers
WHERE is_valid_email = false
ORDER BY customer_id ASC NULLS LAST
