SELECT DISTINCT update_id, order_id, changed_at, received_at,
                trunc((epoch_us(received_at) - epoch_us(changed_at)) * 0.000001)::BIGINT
                    AS lag_seconds
FROM order_updates
