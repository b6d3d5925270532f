SELECT line_id, column_name, target_table, field_text, problem
FROM {{csv_fields}}
WHERE problem IS NOT NULL
