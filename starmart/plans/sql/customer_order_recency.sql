-- Recency, frequency and monetary value per customer at the first run date.
SELECT customer_id, max(order_date) AS last_order_date,
       CAST(DATE '2024-07-01' - max(order_date) AS INTEGER) AS recency_days,
       count(*) AS orders, CAST(sum(net_amount) AS DECIMAL(38, 6)) AS monetary
FROM fact_orders_initial
WHERE customer_id IS NOT NULL
GROUP BY customer_id
