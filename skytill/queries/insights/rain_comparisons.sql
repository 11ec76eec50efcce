-- The dry and rainy mean and the change between them for each region, store size and rain-sensitive product.
WITH observations AS (
    SELECT 'region' AS kind, region AS subject, had_rain AS is_rainy, cents FROM region_days_in_cents
    UNION ALL
    SELECT 'size', store_size, is_rainy, cents FROM store_days_in_cents
    UNION ALL
    SELECT 'product', product_name, is_rainy, cents FROM product_days_in_cents WHERE rainfall_sensitivity = 'High'
), sides AS (
    SELECT kind, subject,
           sum(cents) FILTER (NOT is_rainy) AS dry_cents, count(*) FILTER (NOT is_rainy) AS dry_rows,
           sum(cents) FILTER (is_rainy) AS rainy_cents, count(*) FILTER (is_rainy) AS rainy_rows,
           nullif(dry_cents * rainy_rows, 0) AS base, rainy_cents * dry_rows - base AS gain
    FROM observations
    WHERE subject IS NOT NULL AND is_rainy IS NOT NULL
    GROUP BY kind, subject
)
SELECT kind, subject, gain, base, gain * 100 / base AS change_pct,
       CASE WHEN base IS NOT NULL THEN dry_cents / (100 * dry_rows) END AS dry_mean,
       CASE WHEN base IS NOT NULL THEN rainy_cents / (100 * rainy_rows) END AS rainy_mean,
       ((abs(gain) * 100000 // abs(base) + 5) // 10)::BIGINT AS hundredths,
       printf('%d.%02d%%', hundredths // 100, hundredths % 100) AS change_text,
       coalesce('Sales ' || if(change_pct > 0, 'increase', 'decrease') || ' by ' || change_text || ' on rainy days',
                'Insufficient data to determine rain impact') AS impact,
       CASE WHEN base IS NULL THEN 'Missing data for either rainy or non-rainy conditions' END AS note
FROM sides
