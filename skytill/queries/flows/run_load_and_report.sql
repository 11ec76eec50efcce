-- Row count and total sales of each output of the daily load.
WITH outputs(output_name, row_count, total_sales) AS (
    SELECT 'load_stores', count(*), NULL FROM load_stores
    UNION ALL SELECT 'load_products', count(*), NULL FROM load_products
    UNION ALL SELECT 'load_daily_weather', count(*), NULL FROM load_daily_weather
    UNION ALL SELECT 'load_transactions', count(*), coalesce(sum(total_amount::DECIMAL(18, 2)), 0)
              FROM load_transactions
    UNION ALL SELECT 'build_sales_fact', count(*), coalesce(sum(total_sales::DECIMAL(18, 2)), 0)
              FROM build_sales_fact
    UNION ALL SELECT 'report_sales_by_region_weather', count(*), coalesce(sum(total_sales::DECIMAL(18, 2)), 0)
              FROM report_sales_by_region_weather
    UNION ALL SELECT 'report_product_sales_by_temperature', count(*), coalesce(sum(total_sales::DECIMAL(18, 2)), 0)
              FROM report_product_sales_by_temperature
    UNION ALL SELECT 'report_store_sales_by_size_weather', count(*), coalesce(sum(total_sales::DECIMAL(18, 2)), 0)
              FROM report_store_sales_by_size_weather
)
SELECT output_name, row_count, total_sales::DOUBLE AS total_sales
FROM outputs
