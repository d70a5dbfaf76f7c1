-- Receipts of identified card holders, of any status, with their month.
SELECT *, date_trunc('month', transaction_date)::DATE AS month_start
FROM pos_transactions
WHERE loyalty_card AND customer_id NOT IN ('', 'CUST_00000')
