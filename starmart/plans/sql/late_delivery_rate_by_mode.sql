-- Share of lines received after their commit date, per ship mode and ship year.
SELECT ship_mode, CAST(year(ship_date) AS INTEGER) AS ship_year, count(*) AS lines,
       count(*) FILTER (WHERE receipt_date > commit_date) AS late_lines,
       CAST(count(*) FILTER (WHERE receipt_date > commit_date) AS DOUBLE) / count(*) AS late_rate
FROM fact_sales_initial
WHERE receipt_date IS NOT NULL AND commit_date IS NOT NULL
GROUP BY 1, 2
