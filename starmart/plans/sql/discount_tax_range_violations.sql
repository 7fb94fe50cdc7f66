-- First-build sales rows whose discount or tax lies outside [0, 1].
SELECT sales_line_key, 'discount' AS column_name, discount AS value FROM fact_sales_initial
WHERE discount < 0 OR discount > 1
UNION ALL
SELECT sales_line_key, 'tax' AS column_name, tax AS value FROM fact_sales_initial
WHERE tax < 0 OR tax > 1
