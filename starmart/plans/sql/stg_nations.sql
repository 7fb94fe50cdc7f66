-- Typed, cleaned nations; one row per nation.
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY nation_id
    ORDER BY updated_at DESC NULLS FIRST, nation_name DESC NULLS FIRST, region_id DESC NULLS FIRST,
             comment DESC NULLS FIRST) AS rn
  FROM (
    SELECT
      CAST(nation_id AS BIGINT) AS nation_id,
      replace(upper(nullif(trim(n_name, ' '), '')), 'ẞ', 'SS') AS nation_name,
      CAST(n_regionkey AS BIGINT) AS region_id,
      replace(upper(nullif(trim(n_comment, ' '), '')), 'ẞ', 'SS') AS comment,
      updated_at
    FROM nation_feed
  )
) WHERE rn = 1
