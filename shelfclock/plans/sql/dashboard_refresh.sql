WITH listed (report, store_id, product_id, label, value_pct) AS (
    SELECT 'breach_rate_by_store', store_id, NULL::BIGINT, NULL::VARCHAR, breach_rate_pct
    FROM {{breach_rate_by_store}}
    UNION ALL
    SELECT 'breach_rate_by_traffic', NULL, NULL, traffic_level, breach_rate_pct
    FROM {{breach_rate_by_traffic}}
    UNION ALL
    SELECT 'breach_rate_by_load', NULL, NULL, load_bucket, breach_rate_pct
    FROM {{breach_rate_by_load}}
    UNION ALL
    SELECT 'top_overstocked', store_id, product_id, product_name, surplus_pct
    FROM {{top_overstocked}}
    UNION ALL
    SELECT 'top_understocked', store_id, product_id, product_name, surplus_pct
    FROM {{top_understocked}}
    UNION ALL
    SELECT 'store_health_score', store_id, NULL, NULL, health_score_penalty
    FROM {{store_health_score}}
)
SELECT report,
       row_number() OVER (
           PARTITION BY report
           ORDER BY if(report = 'top_understocked', value_pct, 0) ASC NULLS LAST,
                    value_pct DESC NULLS FIRST,
                    store_id NULLS LAST, product_id, label NULLS LAST
       ) AS row_no,
       store_id, product_id, label,
       value_pct::DECIMAL(24, 2) AS value_pct
FROM listed
