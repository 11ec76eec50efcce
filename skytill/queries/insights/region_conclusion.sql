-- The conclusion on the three main regions.
WITH main_regions AS (
    SELECT region, split_part(impact, 'by ', 2) AS change,
           list_position(['North', 'South', 'Central'], region) AS precedence,
           row_number() OVER (ORDER BY abs(change_pct) DESC, precedence) = 1 AS leads
    FROM region_rain_findings
    WHERE region IN ('North', 'South', 'Central') AND change_pct IS NOT NULL
), in_order AS (
    SELECT list(m ORDER BY leads DESC, precedence) AS r FROM main_regions m
)
SELECT 'Weather Impact by Region' AS title,
       concat('Regional analysis: ',
              'The ' || r[1].region || ' region is most affected by rain with a change of ' || r[1].change
              || '. Meanwhile, the ' || r[2].region || ' region shows a change of ' || r[2].change
              || ' and the ' || r[3].region || ' region ' || r[3].change || '.') AS content
FROM in_order
