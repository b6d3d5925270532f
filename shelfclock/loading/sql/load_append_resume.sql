WITH stored AS (SELECT DISTINCT table_name, key_name, row_key AS key_value FROM {{stored_values}})
SELECT table_name AS target_table,
       row_count AS rows_before,
       count(line_id) - count(reason) AS appended_rows,
       count(*) FILTER (reason = 'already_stored') AS skipped_lines,
       count(*) FILTER (reason <> 'already_stored') AS rejected_lines,
       rows_before + appended_rows AS rows_after
FROM {{stored_row_counts}}
LEFT JOIN {{verdicts_given_stored}} v ON v.target_table = table_name
GROUP BY table_name, row_count
