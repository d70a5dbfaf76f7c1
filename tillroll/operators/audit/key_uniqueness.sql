-- Rows against distinct values, for each key that joins and merges use.
WITH keys(table_name, key_columns, sizes) AS (VALUES
    ('pos_transactions', 'transaction_id',
     ARRAY(SELECT count(*) FROM pos_transactions GROUP BY transaction_id)),
    ('transaction_items', 'transaction_id',
     ARRAY(SELECT count(*) FROM transaction_items GROUP BY transaction_id)),
    ('transaction_items', 'transaction_id,item_id',
     ARRAY(SELECT count(*) FROM transaction_items GROUP BY transaction_id, item_id)),
    ('pos_feed', 'transaction_id,item_id',
     ARRAY(SELECT count(*) FROM pos_feed GROUP BY transaction_id, item_id)),
    ('stores', 'store_id', ARRAY(SELECT count(*) FROM stores GROUP BY store_id)),
    ('products', 'item_id', ARRAY(SELECT count(*) FROM products GROUP BY item_id)),
    ('vendor_master', 'vendor_id', ARRAY(SELECT count(*) FROM vendor_master GROUP BY vendor_id)),
    ('store_promotions', 'store_id,promo_name',
     ARRAY(SELECT count(*) FROM store_promotions GROUP BY store_id, promo_name))
)
SELECT table_name, key_columns,
       coalesce(list_sum(sizes), 0)::BIGINT AS row_count,
       len(sizes) AS distinct_keys,
       len([size FOR size IN sizes IF size > 1]) AS repeated_keys,
       coalesce(list_max(sizes), 0) AS max_rows_per_key,
       row_count = distinct_keys AS is_unique
FROM keys
