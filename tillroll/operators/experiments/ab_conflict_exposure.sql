-- Receipts and amount of stores in both arms, on days that any of their assignments covers.
WITH exposed AS (
    SELECT receipt.*
    FROM pos_transactions receipt
    SEMI JOIN ${conflicted_assignments} span
      ON span.store_id = receipt.store_id AND transaction_date BETWEEN start_date AND end_date
)
SELECT store_id, count(transaction_id) AS receipts, coalesce(sum(total_amount), 0) AS amount
FROM ${ab_assignment_conflicts} LEFT JOIN exposed USING (store_id)
GROUP BY store_id
