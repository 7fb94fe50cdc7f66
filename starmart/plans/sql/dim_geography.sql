-- Every geography version with its hashed version key and current flag.
SELECT *,
  md5(coalesce(geo_id, '_dbt_utils_surrogate_key_null_') || '-' ||
      coalesce(strftime(valid_from, '%Y-%m-%d %H:%M:%S.%g'), '_dbt_utils_surrogate_key_null_')) AS geo_scd_key,
  valid_to IS NULL AS is_current
FROM geography_history
