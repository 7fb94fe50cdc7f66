-- The 100 customers with the highest total net amount.
SELECT customer_id, total, orders, CAST(position AS INTEGER) AS position FROM (
  SELECT customer_id, total, orders, row_number() OVER (ORDER BY total DESC, customer_id ASC) AS position
  FROM (
    SELECT customer_id, CAST(sum(net_amount) AS DECIMAL(38, 6)) AS total, count(DISTINCT order_id) AS orders
    FROM fact_sales_initial WHERE customer_id IS NOT NULL GROUP BY customer_id
  ) WHERE total IS NOT NULL
) WHERE position <= 100
