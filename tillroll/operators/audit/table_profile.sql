-- Rows and columns of the six source tables.
SELECT 'pos_transactions' AS table_name, count(*) AS row_count,
       (SELECT count(*) FROM (DESCRIBE pos_transactions))::INT AS column_count
FROM pos_transactions
UNION ALL
SELECT 'transaction_items' AS table_name, count(*) AS row_count,
       (SELECT count(*) FROM (DESCRIBE transaction_items))::INT AS column_count
FROM transaction_items
UNION ALL
SELECT 'stores' AS table_name, count(*) AS row_count,
       (SELECT count(*) FROM (DESCRIBE stores))::INT AS column_count
FROM stores
UNION ALL
SELECT 'products' AS table_name, count(*) AS row_count,
       (SELECT count(*) FROM (DESCRIBE products))::INT AS column_count
FROM products
UNION ALL
SELECT 'vendor_master' AS table_name, count(*) AS row_count,
       (SELECT count(*) FROM (DESCRIBE vendor_master))::INT AS column_count
FROM vendor_master
UNION ALL
SELECT 'store_promotions' AS table_name, count(*) AS row_count,
       (SELECT count(*) FROM (DESCRIBE store_promotions))::INT AS column_count
FROM store_promotions
