-- The customer dimension without its surrogate key.
SELECT sha256(customer_id) AS customer_id, true AS is_identified,
       min(transaction_date) AS first_tx_date, min(month_start) AS cohort_month
FROM (SELECT DISTINCT customer_id FROM pos_transactions WHERE customer_id NOT IN ('', 'CUST_00000'))
LEFT JOIN ${loyalty_sales} USING (customer_id)
GROUP BY ALL
UNION ALL
SELECT 'CUST_00000', false, NULL, NULL
