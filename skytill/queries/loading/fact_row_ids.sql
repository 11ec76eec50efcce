-- Each fact row's place in key order.
SELECT row_number() OVER (ORDER BY date, store_id, product_id) AS id, date, store_id, product_id
FROM fact_in_cents
