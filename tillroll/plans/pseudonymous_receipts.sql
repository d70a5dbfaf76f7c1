-- The receipts with a hash in place of every real customer id.
SELECT transaction_id, transaction_date, store_id,
       if(customer_id NOT IN ('', 'CUST_00000'), sha256(customer_id), 'CUST_00000')
           AS customer_hash,
       loyalty_card, total_amount, payment_method, status
FROM pos_transactions
