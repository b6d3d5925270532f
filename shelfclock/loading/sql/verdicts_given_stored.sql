-- Why each data line is not loaded, given the enclosing query's stored (key_name, key_value).
WITH lines AS (
    SELECT l.*,
           CASE WHEN fault IS NOT NULL THEN fault
                WHEN s.key_value IS NOT NULL THEN 'already_stored'
                WHEN line_id > min(line_id) OVER (PARTITION BY target_table, l.key_value, fault)
                    THEN 'repeated_key' END AS conflict
    FROM {{csv_typed_lines}} l
    LEFT JOIN stored s ON s.key_name = l.key_name AND s.key_value = l.key_value
),
needs AS (
    SELECT line_id, parent AS key_name, id AS key_value
    FROM lines UNPIVOT (id FOR parent IN (customer_id, store_id, rider_id, product_id, order_id))
    WHERE parent <> key_name
),
candidates AS (SELECT line_id, key_name, key_value FROM lines WHERE conflict IS NULL),
-- A rejection cascades at most twice: from a rider to an order, and from there to its lines.
orphans AS (
    SELECT line_id
    FROM needs
    ANTI JOIN stored USING (key_name, key_value)
    ANTI JOIN candidates USING (key_name, key_value)
),
children AS (
    SELECT line_id
    FROM needs
    SEMI JOIN (FROM candidates SEMI JOIN orphans USING (line_id)) USING (key_name, key_value)
),
grandchildren AS (
    SELECT line_id
    FROM needs
    SEMI JOIN (FROM candidates SEMI JOIN children USING (line_id)) USING (key_name, key_value)
)
SELECT *,
       CASE WHEN conflict IS NOT NULL THEN conflict
            WHEN line_id IN (FROM orphans UNION FROM children UNION FROM grandchildren)
                THEN 'missing_parent' END AS reason
FROM lines
