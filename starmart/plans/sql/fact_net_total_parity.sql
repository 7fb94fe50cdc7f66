-- Sales against order fact net revenue per order month.
SELECT coalesce(s.year_month, o.year_month) AS year_month,
       CAST(coalesce(s.net, 0) AS DECIMAL(38, 6)) AS sales_net,
       CAST(coalesce(o.net, 0) AS DECIMAL(38, 6)) AS orders_net,
       CAST(coalesce(s.net, 0) AS DECIMAL(38, 6)) = CAST(coalesce(o.net, 0) AS DECIMAL(38, 6)) AS equal
FROM (SELECT strftime(order_date, '%Y-%m') AS year_month, sum(net_amount) AS net FROM fact_sales_initial GROUP BY 1) s
FULL OUTER JOIN (SELECT strftime(order_date, '%Y-%m') AS year_month, sum(net_amount) AS net FROM fact_orders_initial GROUP BY 1) o
  ON s.year_month IS NOT DISTINCT FROM o.year_month
