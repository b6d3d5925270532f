SELECT * EXCLUDE (update_id, changed_at, received_at)
FROM order_updates
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, update_id DESC) = 1
