-- Receipts with the placeholder in place of a blank customer id.
SELECT * REPLACE (coalesce(nullif(customer_id, ''), 'CUST_00000') AS customer_id),
       coalesce(customer_id, '') = '' AS was_filled,
       coalesce(customer_id, '') = 'CUST_00000' AS placeholder_clash
FROM pos_transactions
