SELECT count(*) AS stores,
       avg(breach_rate_pct)::DOUBLE AS breach_mean,
       avg(avg_mismatch_pct)::DOUBLE AS mismatch_mean,
       stddev_samp(breach_rate_pct) AS breach_stddev,
       stddev_samp(avg_mismatch_pct) AS mismatch_stddev,
       CASE WHEN count(DISTINCT breach_rate_pct) > 1 AND count(DISTINCT avg_mismatch_pct) > 1
            THEN corr(breach_rate_pct, avg_mismatch_pct) END AS correlation
FROM {{store_health_score}}
WHERE avg_mismatch_pct IS NOT NULL
