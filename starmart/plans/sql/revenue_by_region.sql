-- Net sales revenue per region of the matched geography version, ranked.
SELECT region_name, revenue,
       CAST(row_number() OVER (ORDER BY revenue DESC NULLS LAST, region_name ASC NULLS LAST) AS INTEGER) AS position
FROM (
  SELECT g.region_name, CAST(sum(f.net_amount) AS DECIMAL(38, 6)) AS revenue
  FROM fact_sales_initial f
  JOIN dim_geography g ON f.geo_scd_key = g.geo_scd_key
  GROUP BY g.region_name
)
