-- Every week is worked out afresh from all that came before it.
WITH facts AS {{order_facts}},
weeks AS (SELECT DISTINCT store_id, date_trunc('week', order_date)::DATE AS week_start FROM facts),
rates AS (
    SELECT store_id, week_start,
           count(*) AS total_orders,
           count(*) FILTER (breached) AS breached_orders,
           {{breach_rate_pct}} AS breach_rate_pct
    FROM weeks
    JOIN facts USING (store_id)
    WHERE order_date < week_start + 7
    GROUP BY store_id, week_start
),
pairs AS (
    SELECT store_id, week_start,
           sum(received) AS total_stocked,
           coalesce(sum(sold), 0) AS total_sold
    FROM weeks
    JOIN {{movements}} USING (store_id)
    WHERE ledger_date < week_start + 7
    GROUP BY store_id, week_start, product_id
),
mismatches AS (
    SELECT store_id, week_start, {{mean_mismatch_pct}}::DECIMAL(24, 2) AS avg_mismatch_pct
    FROM pairs
    GROUP BY store_id, week_start
)
SELECT store_id, week_start, breach_rate_pct, avg_mismatch_pct,
       {{health_score_penalty}} AS health_score_penalty
FROM rates
LEFT JOIN mismatches USING (store_id, week_start)
