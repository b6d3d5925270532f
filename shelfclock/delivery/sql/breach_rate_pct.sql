-- The breached share of the enclosing query's orders, rounded in integers to stay exact.
((20000 * breached_orders + total_orders) // nullif(2 * total_orders, 0) * 0.01)::DECIMAL(5, 2)
