-- First load of the order-grain fact.
SELECT
  md5(coalesce(CAST(o.order_id AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS order_fact_key,
  o.* EXCLUDE (updated_at),
  k.customer_scd_key, k.geo_scd_key,
  TIMESTAMP '2024-07-01 00:00:00' AS updated_at
FROM int_orders o
LEFT JOIN customer_version_keys k ON o.customer_id = k.customer_id
