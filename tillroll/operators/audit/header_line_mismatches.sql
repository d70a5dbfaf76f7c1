-- Receipts whose header and lines are not both there and equal.
WITH sides AS (
    SELECT transaction_id, total_amount, store_id,
           count(item_id) AS line_count, sum(line_amount) AS line_total
    FROM pos_transactions FULL JOIN ${valued_lines} USING (transaction_id)
    GROUP BY ALL
)
SELECT * EXCLUDE (store_id), total_amount - line_total AS difference,
       CASE WHEN store_id IS NULL THEN 'NO_HEADER'
            WHEN line_count = 0 THEN 'NO_LINES'
            WHEN difference IS NULL THEN 'NULL_AMOUNT'
            ELSE 'AMOUNT_DIFFERS' END AS issue
FROM sides
WHERE difference IS DISTINCT FROM 0
