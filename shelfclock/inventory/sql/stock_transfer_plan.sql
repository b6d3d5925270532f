-- Every single unit of surplus and of need is numbered.
WITH balances AS (
    SELECT city, product_id, store_id,
           (coalesce(sum(received), 0) - coalesce(sum(sold), 0))::BIGINT AS balance
    FROM {{movements}}
    JOIN dark_stores USING (store_id)
    GROUP BY ALL
),
numbered AS (
    SELECT city, product_id, store_id, balance, row_number() OVER largest_first AS unit
    FROM (SELECT *, unnest(range(abs(balance))) FROM balances)
    WINDOW largest_first AS (
        PARTITION BY city, product_id, balance > 0 ORDER BY abs(balance) DESC, store_id
    )
)
SELECT city, product_id, surplus.store_id AS from_store_id, need.store_id AS to_store_id,
       count(*) AS units
FROM numbered surplus
JOIN numbered need USING (city, product_id, unit)
WHERE surplus.balance > 0 AND need.balance < 0
GROUP BY ALL
