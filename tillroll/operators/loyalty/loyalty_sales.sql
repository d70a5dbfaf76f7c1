-- Completed, positive receipts of identified card holders, at any store.
SELECT * FROM ${loyalty_receipts} WHERE status = 'COMPLETED' AND total_amount > 0
