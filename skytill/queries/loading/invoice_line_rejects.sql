-- The refused invoice lines.
SELECT invoice_id, sold_at, store_id, product_id, quantity, line_total::DOUBLE AS line_total, customer_id, reason
FROM judged_lines
WHERE reason IS NOT NULL
