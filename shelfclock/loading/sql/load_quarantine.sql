SELECT line_id, target_table, file_name, line_no, line_text, reason
FROM {{csv_verdicts}}
WHERE reason IS NOT NULL
