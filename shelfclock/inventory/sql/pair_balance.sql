-- Every stocked pair against its sales. The percentage is rounded in integers to stay exact.
WITH stocked AS (
    SELECT store_id, product_id, sum(quantity)::BIGINT AS total_stocked
    FROM inventory_stock
    GROUP BY ALL
)
SELECT stocked.*,
       coalesce(sold, 0) AS total_sold,
       total_stocked - total_sold AS surplus_units,
       (sign(surplus_units) * sign(total_stocked) * 0.01
        * ((20000 * abs(surplus_units) + abs(total_stocked)) // nullif(2 * abs(total_stocked), 0))
       )::DECIMAL(24, 2) AS surplus_pct
FROM stocked
LEFT JOIN {{pair_demand}} USING (store_id, product_id)
