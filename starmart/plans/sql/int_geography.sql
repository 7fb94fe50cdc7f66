-- One row per staged nation with its region and the hashed geography id.
SELECT
  md5(coalesce(CAST(n.nation_id AS VARCHAR), '_dbt_utils_surrogate_key_null_') || '-' ||
      coalesce(CAST(n.region_id AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS geo_id,
  n.nation_id, n.nation_name, n.region_id, r.region_name, n.updated_at
FROM stg_nations n
LEFT JOIN stg_regions r ON n.region_id = r.region_id
