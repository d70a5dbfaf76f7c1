-- Days of the 547-day history on which each listed store has a receipt.
SELECT store.store_id, opening_date,
       count(DISTINCT transaction_date)::INT AS selling_days,
       547 - selling_days AS missing_days,
       min(transaction_date) AS first_sale,
       max(transaction_date) AS last_sale,
       missing_days = 0 AS is_complete
FROM stores store
LEFT JOIN pos_transactions receipt
  ON receipt.store_id = store.store_id
 AND transaction_date BETWEEN DATE '2024-01-01' AND DATE '2025-06-30'
GROUP BY 1, 2
