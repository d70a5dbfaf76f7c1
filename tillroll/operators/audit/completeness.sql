-- Null or empty values in every column of the six source tables.
WITH wide AS (
    SELECT 'pos_transactions' AS table_name, count(*) AS row_count,
           count(*) - count(nullif(COLUMNS(*)::VARCHAR, ''))
    FROM pos_transactions
    UNION ALL BY NAME
    SELECT 'transaction_items' AS table_name, count(*) AS row_count,
           count(*) - count(nullif(COLUMNS(*)::VARCHAR, ''))
    FROM transaction_items
    UNION ALL BY NAME
    SELECT 'stores' AS table_name, count(*) AS row_count,
           count(*) - count(nullif(COLUMNS(*)::VARCHAR, ''))
    FROM stores
    UNION ALL BY NAME
    SELECT 'products' AS table_name, count(*) AS row_count,
           count(*) - count(nullif(COLUMNS(*)::VARCHAR, ''))
    FROM products
    UNION ALL BY NAME
    SELECT 'vendor_master' AS table_name, count(*) AS row_count,
           count(*) - count(nullif(COLUMNS(*)::VARCHAR, ''))
    FROM vendor_master
    UNION ALL BY NAME
    SELECT 'store_promotions' AS table_name, count(*) AS row_count,
           count(*) - count(nullif(COLUMNS(*)::VARCHAR, ''))
    FROM store_promotions
)
SELECT table_name, column_name, row_count, blank_count,
       100 * blank_count / nullif(row_count, 0) AS blank_pct
FROM (UNPIVOT wide ON COLUMNS(* EXCLUDE (table_name, row_count))
      INTO NAME column_name VALUE blank_count)
