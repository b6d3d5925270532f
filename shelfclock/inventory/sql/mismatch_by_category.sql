SELECT category,
       count(*) AS pairs,
       count(*) FILTER (status = 'overstocked') AS overstocked_pairs,
       count(*) FILTER (status = 'understocked') AS understocked_pairs,
       count(*) FILTER (status = 'matched') AS matched_pairs
FROM {{stock_status}}
JOIN products USING (product_id)
WHERE total_stocked IS NOT NULL
GROUP BY category
