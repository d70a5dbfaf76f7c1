-- Receipts dated before their store opened, by store.
SELECT store_id, opening_date, count(*) AS receipts, coalesce(sum(total_amount), 0) AS amount,
       min(transaction_date) AS first_sale, max(transaction_date) AS last_sale
FROM pos_transactions JOIN stores USING (store_id)
WHERE transaction_date < opening_date
GROUP BY ALL
