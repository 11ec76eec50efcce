-- Accepted lines merged, with their place among the sales of one invoice and product.
SELECT invoice_id AS transaction_id, product_id, sold_time, store_id, customer_id, count(*) AS line_count,
       coalesce(sum(quantity), 0)::BIGINT AS quantity, sum(cents) AS cents,
       row_number() OVER (PARTITION BY invoice_id, product_id ORDER BY sold_time, store_id, customer_id) AS place
FROM judged_lines
WHERE reason IS NULL
GROUP BY invoice_id, product_id, sold_time, store_id, customer_id
