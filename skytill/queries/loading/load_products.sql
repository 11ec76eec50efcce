-- Products whose id is on one distinct row and whose texts fit.
SELECT * EXCLUDE (reason)
FROM judged_products
WHERE reason IS NULL
