SELECT target_table,
       column_name,
       count(*) FILTER (kind = 'empty') AS empty_fields,
       count(*) FILTER (kind = 'integer') AS integer_fields,
       count(*) FILTER (kind = 'decimal') AS decimal_fields,
       count(*) FILTER (kind = 'date') AS date_fields,
       count(*) FILTER (kind = 'time') AS time_fields,
       count(*) FILTER (kind = 'text') AS text_fields,
       CASE WHEN bool_and(kind = 'empty') THEN 'empty'
            WHEN bool_and(kind IN ('empty', 'integer')) THEN 'integer'
            WHEN bool_and(kind IN ('empty', 'integer', 'decimal')) THEN 'decimal'
            WHEN bool_and(kind IN ('empty', 'date')) THEN 'date'
            WHEN bool_and(kind IN ('empty', 'date', 'time')) THEN 'time'
            ELSE 'text' END AS inferred_type
FROM {{csv_fields}}
GROUP BY target_table, column_name
