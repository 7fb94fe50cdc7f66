-- Typed, cleaned, stamped orders; one row per order.
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY order_id
    ORDER BY customer_id DESC NULLS FIRST, order_date DESC NULLS FIRST, order_status DESC NULLS FIRST,
             total_price DESC NULLS FIRST, order_priority DESC NULLS FIRST, clerk DESC NULLS FIRST,
             ship_priority DESC NULLS FIRST, comment DESC NULLS FIRST, updated_at DESC NULLS FIRST) AS rn
  FROM (
    SELECT
      CAST(o_orderkey AS BIGINT) AS order_id,
      CAST(o_custkey AS BIGINT) AS customer_id,
      CASE WHEN regexp_full_match(o_orderdate, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
           THEN CAST(try_strptime(o_orderdate, '%Y-%m-%d') AS DATE) END AS order_date,
      replace(upper(nullif(trim(o_orderstatus, ' '), '')), 'ẞ', 'SS') AS order_status,
      CAST(o_totalprice AS DECIMAL(18, 2)) AS total_price,
      replace(upper(nullif(trim(o_orderpriority, ' '), '')), 'ẞ', 'SS') AS order_priority,
      replace(upper(nullif(trim(o_clerk, ' '), '')), 'ẞ', 'SS') AS clerk,
      CAST(o_shippriority AS BIGINT) AS ship_priority,
      replace(upper(nullif(trim(o_comment, ' '), '')), 'ẞ', 'SS') AS comment,
      TIMESTAMP '2024-07-01 00:00:00' AS updated_at
    FROM src_orders
  )
) WHERE rn = 1
