-- Merged lines that lose to an earlier sale of their invoice and product.
SELECT transaction_id, product_id, place::INT AS position, sold_time AS sold_at, store_id, customer_id, line_count,
       quantity, cents / 100 AS total_amount,
       min(sold_time) OVER (PARTITION BY transaction_id, product_id) AS kept_sold_at
FROM merged_lines
QUALIFY place > 1
