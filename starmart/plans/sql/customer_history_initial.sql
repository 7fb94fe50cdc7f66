-- First-run customer history: one open version per customer.
SELECT *, updated_at AS valid_from, CAST(NULL AS TIMESTAMP) AS valid_to FROM int_customer
