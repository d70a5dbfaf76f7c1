-- The fact without its surrogate keys.
SELECT transaction_id, item_id, item.transaction_date, quantity, unit_price, line_amount,
       item.total_amount, payment_method, was_on_promo,
       (customer_id NOT IN ('', 'CUST_00000')) IS TRUE AS is_identified_customer,
       status, is_excluded, exclusion_reason
FROM ${receipt_items} item JOIN ${flag_exclusions} USING (transaction_id)
