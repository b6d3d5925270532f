SELECT *,
       CASE WHEN 10 * total_stocked > 11 * total_sold THEN 'overstocked'
            WHEN 10 * total_stocked < 9 * total_sold THEN 'understocked'
            WHEN total_stocked IS NOT NULL THEN 'matched' END AS status
FROM {{pair_balance}}
WHERE store_id IS NOT NULL AND product_id IS NOT NULL
