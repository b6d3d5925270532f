SELECT table_name AS target_table,
       count(line_id) AS data_lines,
       count(line_id) - count(reason) AS loaded_rows,
       count(reason) AS rejected_lines
FROM {{table_names}}
LEFT JOIN {{csv_verdicts}} v ON v.target_table = table_name
GROUP BY table_name
