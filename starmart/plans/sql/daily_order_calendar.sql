-- Orders and net order value per day of 2018 to 2023, days without orders included.
SELECT d.date_day, coalesce(o.orders, 0) AS orders, CAST(coalesce(o.net, 0) AS DECIMAL(38, 6)) AS net_amount,
       isodow(d.date_day) IN (6, 7) AS is_weekend
FROM (SELECT CAST(range AS DATE) AS date_day FROM range(DATE '2018-01-01', DATE '2024-01-01', INTERVAL 1 DAY)) d
LEFT JOIN (SELECT order_date, count(*) AS orders, sum(net_amount) AS net FROM fact_orders_initial GROUP BY 1) o
  ON d.date_day = o.order_date
