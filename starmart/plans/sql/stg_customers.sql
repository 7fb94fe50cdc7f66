-- Typed, cleaned customers; one row per customer, latest change time then every column descending.
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY customer_id
    ORDER BY updated_at DESC NULLS FIRST, customer_name DESC NULLS FIRST, customer_address DESC NULLS FIRST,
             customer_phone DESC NULLS FIRST, nation_id DESC NULLS FIRST, account_balance DESC NULLS FIRST,
             market_segment DESC NULLS FIRST, comment DESC NULLS FIRST) AS rn
  FROM (
    SELECT
      CAST(customer_id AS BIGINT) AS customer_id,
      replace(upper(nullif(trim(c_name, ' '), '')), 'ẞ', 'SS') AS customer_name,
      replace(upper(nullif(trim(c_address, ' '), '')), 'ẞ', 'SS') AS customer_address,
      nullif(trim(c_phone, ' '), '') AS customer_phone,
      CAST(c_nationkey AS BIGINT) AS nation_id,
      CAST(c_acctbal AS DECIMAL(18, 2)) AS account_balance,
      replace(upper(nullif(trim(c_mktsegment, ' '), '')), 'ẞ', 'SS') AS market_segment,
      replace(upper(nullif(trim(c_comment, ' '), '')), 'ẞ', 'SS') AS comment,
      updated_at
    FROM customer_feed
  )
) WHERE rn = 1
