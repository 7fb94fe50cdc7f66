-- Net revenue and lines per nation of the matched geography version and order month.
SELECT g.nation_name, strftime(f.order_date, '%Y-%m') AS year_month,
       CAST(sum(f.net_amount) AS DECIMAL(38, 6)) AS revenue, count(*) AS lines
FROM fact_sales_initial f
JOIN dim_geography g ON f.geo_scd_key = g.geo_scd_key
GROUP BY 1, 2
