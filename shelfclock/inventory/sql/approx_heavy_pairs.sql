SELECT store_id, product_id,
       count(*) AS estimated_lines,
       (sum(count(*)) OVER ())::BIGINT AS all_lines
FROM {{sold_lines}}
GROUP BY store_id, product_id
QUALIFY 2000 * estimated_lines >= all_lines
