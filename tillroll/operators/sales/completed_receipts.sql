-- Completed receipts with a positive amount, at any store.
SELECT * FROM pos_transactions WHERE status = 'COMPLETED' AND total_amount > 0
