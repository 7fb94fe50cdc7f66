-- Rows of both facts and the customer dimension after the first build.
SELECT 'fact_sales' AS table_name, count(*) AS row_count FROM fact_sales_initial
UNION ALL SELECT 'fact_orders', count(*) FROM fact_orders_initial
UNION ALL SELECT 'dim_customer', count(*) FROM dim_customer_initial
