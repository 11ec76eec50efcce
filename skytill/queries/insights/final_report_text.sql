-- The non-blank lines of the final report for the default date.
WITH headings(block, section, lines) AS (
    VALUES (1, 'conclusions',
            ['# Weather and Sales Relationship Analysis', 'Date generated: 2024-07-01', '## Summary',
             '- How weather affects sales in different regions',
             '- Which products are most sensitive to weather changes',
             '- How different store sizes perform in various weather conditions', '## Key Conclusions']),
           (2, 'regional_findings', ['## Detailed Insights', '### Regional Impact']),
           (3, 'temperature_sensitive_products', ['### Top Temperature-Sensitive Products']),
           (4, 'rainfall_sensitive_products', ['### Top Rainfall-Sensitive Products']),
           (5, 'store_size_findings', ['### Store Performance by Size'])
), paragraphs AS (
    SELECT block, 0 AS position, lines FROM headings
    UNION ALL
    SELECT block, position, i.lines FROM report_items i JOIN headings USING (section)
), printed AS (
    SELECT block, position, unnest(lines) AS line, generate_subscripts(lines, 1) AS part FROM paragraphs
)
SELECT row_number() OVER (ORDER BY block, position, part)::INT AS line_no, line
FROM printed
WHERE line IS NOT NULL
