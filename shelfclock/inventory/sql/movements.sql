-- Restocks and sold lines as signed entries of their pair; either quantity may be null.
SELECT store_id, product_id, stock_in_date AS ledger_date, quantity AS received, NULL AS sold
FROM inventory_stock
WHERE store_id IS NOT NULL AND product_id IS NOT NULL
UNION ALL
SELECT store_id, product_id, order_date, NULL, quantity FROM {{sold_lines}}
