-- The five best sellers of each store and rain flag.
SELECT store_id, is_rainy,
       row_number() OVER (PARTITION BY store_id, is_rainy ORDER BY sum(cents) DESC, product_id)::INT AS rank,
       product_id, product_name, sum(cents) / 100 AS total_sales, sum(quantity)::BIGINT AS total_quantity
FROM fact_in_cents
WHERE is_rainy IS NOT NULL
GROUP BY store_id, is_rainy, product_id, product_name
QUALIFY rank <= 5
