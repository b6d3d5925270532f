SELECT table_name,
       column_name,
       count(row_key) AS row_count,
       count(row_key) - count(field_text) AS null_count,
       count(DISTINCT field_text) AS distinct_count
FROM information_schema.columns
JOIN {{table_names}} USING (table_name)
LEFT JOIN {{stored_values}} USING (table_name, column_name)
GROUP BY table_name, column_name
