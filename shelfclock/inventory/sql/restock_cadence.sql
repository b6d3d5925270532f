WITH dates AS (
    SELECT DISTINCT store_id, product_id, stock_in_date,
                    coalesce(shelf_life_days <= 10, false) AS perishable
    FROM inventory_stock
    JOIN products USING (product_id)
    WHERE store_id IS NOT NULL AND stock_in_date IS NOT NULL AND quantity > 0
),
gaps AS (
    SELECT *, stock_in_date - lag(stock_in_date) OVER in_turn AS gap
    FROM dates
    WINDOW in_turn AS (PARTITION BY store_id, product_id ORDER BY stock_in_date)
)
SELECT store_id, product_id, perishable,
       count(*) AS restock_days,
       avg(gap) AS mean_gap_days,
       max(gap)::INT AS longest_gap_days,
       count(*) FILTER (gap < if(perishable, 2, 10)) AS short_gaps,
       count(*) FILTER (gap > if(perishable, 3, 18)) AS long_gaps
FROM gaps
GROUP BY ALL
