-- Typed, cleaned, stamped regions; one row per region.
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY region_id
    ORDER BY updated_at DESC NULLS FIRST, region_name DESC NULLS FIRST, comment DESC NULLS FIRST) AS rn
  FROM (
    SELECT
      CAST(r_regionkey AS BIGINT) AS region_id,
      replace(upper(nullif(trim(r_name, ' '), '')), 'ẞ', 'SS') AS region_name,
      replace(upper(nullif(trim(r_comment, ' '), '')), 'ẞ', 'SS') AS comment,
      TIMESTAMP '2024-07-01 00:00:00' AS updated_at
    FROM src_region
  )
) WHERE rn = 1
