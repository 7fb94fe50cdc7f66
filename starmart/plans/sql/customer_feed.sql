-- Raw customers as a change feed: rule-based edits and a key-derived change time.
SELECT
  c_custkey AS customer_id,
  CASE WHEN c_custkey % 10 = 0 THEN c_name || ' ' ELSE c_name END AS c_name,
  CASE WHEN c_custkey % 15 = 0 THEN '  NEW ADDRESS ' || c_address ELSE c_address END AS c_address,
  c_phone,
  c_nationkey,
  c_acctbal,
  CASE WHEN c_custkey % 20 = 0 THEN 'AUTOMOBILE' ELSE c_mktsegment END AS c_mktsegment,
  c_comment,
  TIMESTAMP '2020-01-01 00:00:00' + to_days(CAST(c_custkey % 5 AS INTEGER)) AS updated_at
FROM src_customer
