-- Every field of the well-formed data lines: what it looks like, and what is wrong with it.
WITH fields AS (
    SELECT line_id, target_table, key_name,
           unnest(header) AS column_name,
           unnest(fields) AS field_text
    FROM {{csv_data_lines}}
    WHERE well_formed
),
read AS (
    SELECT *,
           CASE WHEN field_text = '' THEN 'empty'
                WHEN regexp_full_match(field_text, '-?[0-9]+') THEN 'integer'
                WHEN regexp_full_match(field_text, '-?[0-9]+\.[0-9]+') THEN 'decimal'
                WHEN NOT regexp_full_match(field_text[:10], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                     OR field_text LIKE '0000%'
                     OR try_cast(field_text[:10] AS DATE) IS NULL THEN 'text'
                WHEN length(field_text) = 10 THEN 'date'
                WHEN regexp_full_match(
                    field_text[11:], ' ([01][0-9]|2[0-3])(:[0-5][0-9]){2}(\.[0-9]{1,9})?'
                ) THEN 'time'
                ELSE 'text' END AS kind,
           CASE column_name WHEN 'city' THEN 50 WHEN 'zone' THEN 50 WHEN 'category' THEN 50
                            WHEN 'product_name' THEN 100 WHEN 'batch_id' THEN 20
                            WHEN 'traffic_level' THEN 10 WHEN 'weather' THEN 20 END AS max_length,
           CASE WHEN max_length IS NOT NULL THEN 'text'
                WHEN column_name LIKE '%id' THEN 'bigint'
                WHEN column_name LIKE '%date' THEN 'date'
                WHEN column_name LIKE '%time' THEN 'time'
                WHEN column_name IN ('capacity', 'shelf_life_days', 'quantity', 'hour') THEN 'int'
                ELSE 'money' END AS declared,
           regexp_full_match(field_text, '-?[0-9]+(\.0+)?') AS is_whole,
           CASE WHEN is_whole THEN try_cast(split_part(field_text, '.', 1) AS BIGINT) END AS whole
    FROM fields
)
SELECT *,
       CASE WHEN kind = 'empty' THEN NULL
            WHEN declared IN ('int', 'bigint') AND NOT is_whole
                 OR declared = 'money' AND kind NOT IN ('integer', 'decimal')
                 OR declared IN ('date', 'time') AND kind <> declared THEN 'bad_spelling'
            WHEN declared = 'bigint' AND whole IS NULL
                 OR declared = 'int' AND try_cast(whole AS INT) IS NULL
                 OR declared = 'money'
                    AND regexp_matches(field_text, '^-?0*([1-9][0-9]{8}|9{8}\.99[5-9])')
                THEN 'too_large'
            WHEN length(field_text) > max_length THEN 'too_long'
            WHEN column_name = 'hour' AND whole NOT BETWEEN 0 AND 23 THEN 'out_of_range'
            WHEN column_name = 'traffic_level' AND field_text NOT IN ('low', 'medium', 'high')
                THEN 'not_allowed' END AS problem
FROM read
