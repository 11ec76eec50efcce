-- Every invoice line with its time, its amount in cents and the reason for refusing it, if any.
SELECT *, try_strptime(sold_at, '%Y-%m-%d %H:%M:%S') AS sold_time, coalesce(line_total * 100, 0)::BIGINT AS cents,
       CASE WHEN coalesce(invoice_id, '') = '' OR coalesce(sold_at, '') = ''
                 OR store_id IS NULL OR product_id IS NULL OR customer_id IS NULL THEN 'missing_key'
            WHEN length(invoice_id) > 100 THEN 'too_long'
            WHEN strftime(sold_time, '%Y-%m-%d %H:%M:%S') IS DISTINCT FROM sold_at
                 OR sold_at LIKE '0000%' THEN 'bad_time'
            WHEN store_id NOT IN (SELECT store_id FROM load_stores) THEN 'unknown_store'
            WHEN product_id NOT IN (SELECT product_id FROM load_products) THEN 'unknown_product'
       END AS reason
FROM invoice_lines
