-- Returned share of lines and revenue per region.
SELECT g.region_name, count(*) AS lines, count(*) FILTER (WHERE f.return_flag = 'R') AS returned_lines,
       CAST(coalesce(sum(f.net_amount) FILTER (WHERE f.return_flag = 'R'), 0) AS DECIMAL(38, 6)) AS returned_revenue,
       CAST(count(*) FILTER (WHERE f.return_flag = 'R') AS DOUBLE) / count(*) AS return_rate
FROM fact_sales_initial f
JOIN dim_geography g ON f.geo_scd_key = g.geo_scd_key
GROUP BY 1
