SELECT target_table,
       file_name,
       count(line_id) AS data_lines,
       count(*) FILTER (fault = 'malformed') AS malformed_lines,
       count(*) FILTER (fault <> 'malformed') AS faulty_lines,
       count(line_id) - count(fault) AS staged_rows
FROM (SELECT DISTINCT target_table, file_name FROM csv_lines WHERE target_table IN {{table_names}})
LEFT JOIN {{csv_typed_lines}} USING (target_table, file_name)
GROUP BY ALL
