SELECT store_id, product_id, sum(quantity)::BIGINT AS sold FROM {{sold_lines}} GROUP BY ALL
