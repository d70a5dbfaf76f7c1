-- The latest version of every fed line, with its customer id hashed.
SELECT transaction_id, item_id, transaction_date, store_id,
       if(customer_id NOT IN ('', 'CUST_00000'), sha256(customer_id), 'CUST_00000')
           AS customer_hash,
       payment_method, status, total_amount, quantity, unit_price, line_amount, was_on_promo,
       load_timestamp
FROM ${fed_items}
