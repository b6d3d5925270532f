WITH grid AS (
    SELECT store_id, unnest((SELECT list(product_id) FROM products)) AS product_id FROM dark_stores
)
SELECT store_id,
       product_id,
       coalesce(sold, 30) AS demand_units,
       coalesce(shelf_life_days <= 10, false) AS perishable,
       if(perishable, 3, 14) AS gap_days,
       90 // gap_days AS num_restocks,
       greatest(demand_units // num_restocks, 5) AS qty_per_restock
FROM grid
JOIN products USING (product_id)
LEFT JOIN {{pair_demand}} USING (store_id, product_id)
