-- Level by level: each frequent set is extended by every higher product of its baskets.
WITH RECURSIVE members AS (
    SELECT DISTINCT order_id, product_id
    FROM order_items
    WHERE order_id IS NOT NULL AND product_id IS NOT NULL
),
shares AS (
    SELECT *,
           count(DISTINCT order_id) OVER () AS total,
           count(*) OVER (PARTITION BY product_id) / total AS share
    FROM members
),
found AS (
    SELECT order_id, [product_id] AS products, share AS by_chance, total FROM shares
    UNION ALL
    SELECT order_id, list_append(f.products, s.product_id), f.by_chance * s.share, s.total
    FROM found f
    JOIN shares s USING (order_id)
    WHERE s.product_id > f.products[-1] AND len(f.products) < 4
    QUALIFY count(*) OVER (PARTITION BY f.products, s.product_id) >= greatest(s.total / 1000, 10)
)
SELECT array_to_string(products, ',') AS product_set,
       len(products)::INT AS set_size,
       count(*) AS baskets,
       count(*) / max(total) / max(by_chance) AS lift
FROM found
WHERE len(products) > 1
GROUP BY products
