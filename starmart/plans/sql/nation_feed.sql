-- Raw nations with a key-derived change time.
SELECT
  n_nationkey AS nation_id,
  n_name,
  n_regionkey,
  n_comment,
  TIMESTAMP '2020-01-01 00:00:00' + to_days(CAST(n_nationkey % 3 AS INTEGER)) AS updated_at
FROM src_nation
