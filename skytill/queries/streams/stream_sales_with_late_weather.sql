-- The two streams end where the batch roll-up does.
SELECT * FROM store_daily_sales
