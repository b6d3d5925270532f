WITH listed (statement_no, key_name, store_id, label, total, breached, rate) AS (
    SELECT 1, 'store_id', store_id, store_id::VARCHAR, * EXCLUDE (store_id)
    FROM {{breach_rate_by_store}}
    UNION ALL
    SELECT 2, 'traffic_level', NULL, * FROM {{breach_rate_by_traffic}}
    UNION ALL
    SELECT 3, 'load_bucket', NULL, * FROM {{breach_rate_by_load}}
)
SELECT statement_no,
       row_number() OVER (PARTITION BY statement_no ORDER BY rate DESC, store_id, label) AS row_no,
       unnest([key_name, 'total_orders', 'breached_orders', 'breach_rate_pct']) AS column_name,
       unnest([label, total::VARCHAR, breached::VARCHAR, rate::VARCHAR]) AS cell_text
FROM listed
