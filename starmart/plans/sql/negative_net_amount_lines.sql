-- First-build sales rows with a negative net amount.
SELECT sales_line_key, order_id, line_number, net_amount FROM fact_sales_initial WHERE net_amount < 0
