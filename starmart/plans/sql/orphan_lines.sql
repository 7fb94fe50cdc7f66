-- Staged lines whose order is missing.
SELECT l.order_id, l.line_number, l.ship_date, l.extended_price
FROM stg_lineitems l
WHERE NOT EXISTS (SELECT 1 FROM stg_orders o WHERE o.order_id = l.order_id)
