-- The list entries of the final report.
SELECT section, position::INT AS position, subject, statement
FROM report_items
