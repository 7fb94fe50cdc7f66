-- Staged orders without staged lines.
SELECT o.order_id, o.customer_id, o.order_date, o.order_status
FROM stg_orders o
WHERE NOT EXISTS (SELECT 1 FROM stg_lineitems l WHERE l.order_id = o.order_id)
