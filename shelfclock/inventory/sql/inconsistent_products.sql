SELECT product_id,
       count(*) FILTER (status = 'overstocked') AS overstocked_stores,
       count(*) FILTER (status = 'understocked') AS understocked_stores,
       (sum(surplus_units) FILTER (status = 'overstocked'))::BIGINT AS excess_units,
       (sum(-surplus_units) FILTER (status = 'understocked'))::BIGINT AS short_units
FROM {{stock_status}}
GROUP BY product_id
HAVING overstocked_stores > 0 AND understocked_stores > 0
