-- Each store's invoiced money by where it went.
WITH ledger AS (
    SELECT store_id, 'raw' AS account, cents FROM judged_lines
    UNION ALL SELECT store_id, 'refused', cents FROM judged_lines WHERE reason IS NOT NULL
    UNION ALL SELECT store_id, 'conflict', cents FROM merged_lines WHERE place > 1
    UNION ALL SELECT store_id, if(is_rainy IS NULL, 'without', 'with'), cents FROM fact_in_cents
)
SELECT store_id, count(*) FILTER (account = 'raw') AS line_count,
       sum(if(account = 'raw', cents, 0)) / 100 AS raw_amount,
       sum(if(account = 'refused', cents, 0)) / 100 AS refused_amount,
       sum(if(account = 'conflict', cents, 0)) / 100 AS conflict_amount,
       sum(if(account = 'with', cents, 0)) / 100 AS with_weather_amount,
       sum(if(account = 'without', cents, 0)) / 100 AS without_weather_amount
FROM ledger
GROUP BY store_id
