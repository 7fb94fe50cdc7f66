-- First load of the line-grain sales fact.
SELECT
  md5(coalesce(CAST(s.order_id AS VARCHAR), '_dbt_utils_surrogate_key_null_') || '-' ||
      coalesce(CAST(s.line_number AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS sales_line_key,
  s.* EXCLUDE (updated_at),
  k.customer_scd_key, k.geo_scd_key,
  TIMESTAMP '2024-07-01 00:00:00' AS updated_at
FROM int_sales s
LEFT JOIN customer_version_keys k ON s.customer_id = k.customer_id
