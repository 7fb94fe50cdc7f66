-- Typed, cleaned, stamped lines; one row per (order, line number), latest ship date first.
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY order_id, line_number
    ORDER BY ship_date DESC NULLS FIRST, part_id DESC NULLS FIRST, supplier_id DESC NULLS FIRST,
             quantity DESC NULLS FIRST, extended_price DESC NULLS FIRST, discount DESC NULLS FIRST,
             tax DESC NULLS FIRST, return_flag DESC NULLS FIRST, line_status DESC NULLS FIRST,
             commit_date DESC NULLS FIRST, receipt_date DESC NULLS FIRST, ship_instruct DESC NULLS FIRST,
             ship_mode DESC NULLS FIRST, comment DESC NULLS FIRST, updated_at DESC NULLS FIRST) AS rn
  FROM (
    SELECT
      CAST(l_orderkey AS BIGINT) AS order_id,
      CAST(l_linenumber AS BIGINT) AS line_number,
      CAST(l_partkey AS BIGINT) AS part_id,
      CAST(l_suppkey AS BIGINT) AS supplier_id,
      CAST(l_quantity AS DECIMAL(18, 2)) AS quantity,
      CAST(l_extendedprice AS DECIMAL(18, 2)) AS extended_price,
      CAST(l_discount AS DECIMAL(18, 4)) AS discount,
      CAST(l_tax AS DECIMAL(18, 4)) AS tax,
      replace(upper(nullif(trim(l_returnflag, ' '), '')), 'ẞ', 'SS') AS return_flag,
      replace(upper(nullif(trim(l_linestatus, ' '), '')), 'ẞ', 'SS') AS line_status,
      CASE WHEN regexp_full_match(l_shipdate, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
           THEN CAST(try_strptime(l_shipdate, '%Y-%m-%d') AS DATE) END AS ship_date,
      CASE WHEN regexp_full_match(l_commitdate, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
           THEN CAST(try_strptime(l_commitdate, '%Y-%m-%d') AS DATE) END AS commit_date,
      CASE WHEN regexp_full_match(l_receiptdate, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
           THEN CAST(try_strptime(l_receiptdate, '%Y-%m-%d') AS DATE) END AS receipt_date,
      replace(upper(nullif(trim(l_shipinstruct, ' '), '')), 'ẞ', 'SS') AS ship_instruct,
      replace(upper(nullif(trim(l_shipmode, ' '), '')), 'ẞ', 'SS') AS ship_mode,
      replace(upper(nullif(trim(l_comment, ' '), '')), 'ẞ', 'SS') AS comment,
      TIMESTAMP '2024-07-01 00:00:00' AS updated_at
    FROM src_lineitem
  )
) WHERE rn = 1
