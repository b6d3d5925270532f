-- Why each data line is not loaded into empty tables; null for those that are.
WITH stored AS (SELECT '' AS key_name, 0::BIGINT AS key_value WHERE false)
SELECT * FROM {{verdicts_given_stored}}
