-- Completed receipts with a positive amount, outside the store under audit.
SELECT * FROM ${completed_receipts} WHERE store_id <> 'TIENDA_037'
