-- Ship-to-receipt days per ship mode.
SELECT ship_mode, count(*) AS lines, avg(receipt_date - ship_date) AS avg_delay,
       CAST(min(receipt_date - ship_date) AS INTEGER) AS min_delay,
       CAST(max(receipt_date - ship_date) AS INTEGER) AS max_delay
FROM fact_sales_initial
WHERE ship_date IS NOT NULL AND receipt_date IS NOT NULL
GROUP BY ship_mode
