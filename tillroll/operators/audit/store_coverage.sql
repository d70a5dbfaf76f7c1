-- Store ids of the master and of the receipts, matched both ways.
SELECT store_id, count(transaction_id) AS receipts,
       CASE WHEN count(stores.store_id) = 0 THEN 'UNKNOWN_STORE'
            WHEN receipts = 0 THEN 'NO_SALES'
            ELSE 'MATCHED' END AS coverage
FROM stores FULL JOIN pos_transactions USING (store_id)
GROUP BY 1
