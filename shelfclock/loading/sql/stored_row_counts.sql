SELECT table_name, row_count FROM {{database_export}}
