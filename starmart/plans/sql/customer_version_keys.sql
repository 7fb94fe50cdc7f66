-- Open customer version per customer with the open geography version of its nation and region.
SELECT c.customer_id, c.customer_scd_key, g.geo_scd_key
FROM dim_customer_initial c
LEFT JOIN dim_geography g
  ON g.is_current AND c.nation_id = g.nation_id AND c.region_id = g.region_id
WHERE c.is_current
