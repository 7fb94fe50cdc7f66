-- Customers whose nation, or whose nation's region, is NULL or unknown.
SELECT c.customer_id, c.nation_id, c.region_id,
       CASE WHEN n.nation_id IS NULL THEN 'no_nation' ELSE 'no_region' END AS reason
FROM int_customer c
LEFT JOIN stg_nations n ON c.nation_id = n.nation_id
LEFT JOIN stg_regions r ON c.region_id = r.region_id
WHERE n.nation_id IS NULL OR r.region_id IS NULL
