-- Receipts with the same header and the same lines as others, under different ids.
WITH baskets AS (
    SELECT transaction_id,
           list_sort(list((item_id, quantity, unit_price, was_on_promo))) AS contents
    FROM transaction_items
    GROUP BY transaction_id
)
SELECT transaction_id, min(transaction_id) OVER alike AS first_id, count(*) OVER alike AS copies,
       store_id, transaction_date,
       (customer_id NOT IN ('', 'CUST_00000')) IS TRUE AS is_identified_customer,
       len(contents) AS line_count,
       if(transaction_id = first_id, 0, total_amount)::DECIMAL(38, 2) AS excess_amount
FROM pos_transactions JOIN baskets USING (transaction_id)
WINDOW alike AS (PARTITION BY store_id, transaction_date, customer_id, loyalty_card, total_amount,
                              payment_method, status, contents)
QUALIFY copies > 1
