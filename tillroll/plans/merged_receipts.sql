-- The receipt history with the feed's latest headers in place, and what that changed.
WITH merged AS (
    SELECT transaction_id, transaction_date, store_id, customer_id, loyalty_card, total_amount,
           payment_method, status
    FROM ${fed_headers}
    UNION ALL
    SELECT * FROM pos_transactions ANTI JOIN pos_feed USING (transaction_id)
)
SELECT *, 'UNCHANGED' AS merge_action FROM (FROM merged INTERSECT FROM pos_transactions)
UNION ALL
SELECT *,
       if(transaction_id IN (SELECT transaction_id FROM pos_transactions), 'UPDATED', 'INSERTED')
FROM (FROM merged EXCEPT FROM pos_transactions)
