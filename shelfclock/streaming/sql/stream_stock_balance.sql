SELECT store_id,
       product_id,
       coalesce(sum(received), 0)::BIGINT AS total_stocked,
       coalesce(sum(sold), 0)::BIGINT AS total_sold,
       total_stocked - total_sold AS balance
FROM {{movements}}
GROUP BY store_id, product_id
