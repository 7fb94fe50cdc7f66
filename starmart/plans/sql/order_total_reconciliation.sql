-- Orders whose stated total disagrees with their lines by more than 0.01.
SELECT order_id, total_price, recomputed, difference FROM (
  SELECT o.order_id, o.total_price, o.line_count,
         CAST(round(r.total, 2) AS DECIMAL(38, 2)) AS recomputed,
         CAST(o.total_price - CAST(round(r.total, 2) AS DECIMAL(38, 2)) AS DECIMAL(38, 2)) AS difference
  FROM int_orders o
  LEFT JOIN (
    SELECT order_id,
           sum(CASE WHEN extended_price IS NOT NULL AND tax IS NOT NULL AND discount IS NOT NULL
                    THEN CAST(extended_price AS DECIMAL(38, 10)) * (1 + tax) * (1 - discount) END) AS total
    FROM stg_lineitems GROUP BY order_id
  ) r ON o.order_id = r.order_id
)
WHERE total_price IS NULL OR line_count IS NULL OR abs(difference) > 0.01
