-- Each region's margin per dry and rainy store-day, and the volume, mix and rate effects between them.
-- The effects are linear, so sales and costs are bridged apart and added up last; that keeps small effects exact.
WITH costed AS (
    SELECT *, count(DISTINCT (store_id, date)) FILTER (NOT is_rainy) OVER (PARTITION BY region) AS d0,
           count(DISTINCT (store_id, date)) FILTER (is_rainy) OVER (PARTITION BY region) AS d1
    FROM fact_in_cents JOIN (SELECT product_id, price FROM load_products) USING (product_id)
    WHERE region IS NOT NULL AND is_rainy IS NOT NULL AND isfinite(price)
    QUALIFY d0 > 0 AND d1 > 0
), per_product AS (
    SELECT region, d0, d1, part,
           sum(quantity) FILTER (NOT is_rainy) AS q0, sum(quantity) FILTER (is_rainy) AS q1,
           sum(margin) FILTER (NOT is_rainy) AS m0, sum(margin) FILTER (is_rainy) AS m1
    FROM (SELECT *, unnest(['sales', 'cost']) AS part, unnest([cents / 100, -quantity * price]) AS margin FROM costed)
    GROUP BY region, d0, d1, part, product_id
), bridged AS (
    SELECT region, sum(m0) / d0 AS dry, sum(m1) / d1 AS rainy,
           CASE WHEN sum(q0) > 0 THEN (sum(q1) / d1 - sum(q0) / d0) * (sum(m0) / sum(q0)) END AS volume,
           CASE WHEN sum(q0) > 0 THEN sum(if(q0 > 0 AND q1 > 0, m1 - q1 * (m0 / q0), 0)) / d1 END AS rate
    FROM per_product
    GROUP BY region, d0, d1, part
), figures AS (
    SELECT region, sum(dry) AS dry_margin, sum(rainy) AS rainy_margin, sum(volume) AS volume_effect,
           sum(rainy - dry - volume - rate) AS mix_effect, sum(rate) AS rate_effect
    FROM bridged
    GROUP BY region
)
SELECT region, if(abs(COLUMNS('.*_.*')) <= 1e-6, 0, COLUMNS('.*_.*')) AS "\0" FROM figures
