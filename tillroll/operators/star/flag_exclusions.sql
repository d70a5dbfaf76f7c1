-- Every receipt with the first audit rule that excludes it.
WITH judged AS (
    SELECT *,
           CASE WHEN total_amount = 0 THEN 'ZERO_AMOUNT'
                WHEN EXISTS (FROM stores WHERE store_id = receipt.store_id
                                           AND opening_date > transaction_date) THEN 'PRE_OPENING'
                WHEN EXISTS (FROM ${conflicted_assignments}
                             WHERE store_id = receipt.store_id
                               AND transaction_date BETWEEN start_date AND end_date)
                THEN 'AB_CONFLICT' END AS reason
    FROM pos_transactions receipt
)
SELECT transaction_id, transaction_date, store_id, total_amount,
       reason IS NOT NULL AS is_excluded, reason AS exclusion_reason
FROM judged
