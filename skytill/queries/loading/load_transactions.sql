-- The first sale of each invoice and product.
SELECT transaction_id, sold_time::DATE AS date, store_id, product_id, quantity, cents / 100 AS total_amount,
       customer_id
FROM merged_lines
WHERE place = 1
