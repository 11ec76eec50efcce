-- Visits and basket sizes by region and rain.
SELECT region, is_rainy, count(DISTINCT (transaction_id, store_id, date)) AS baskets,
       count(DISTINCT customer_id) AS customers, count(DISTINCT (store_id, date)) AS store_days,
       baskets / store_days AS baskets_per_store_day, sum(cents) / 100 / baskets AS average_basket_value,
       sum(quantity) / baskets AS average_basket_units
FROM located_transactions
GROUP BY region, is_rainy
