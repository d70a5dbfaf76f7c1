-- Each receipt and audit rule that any of its feed rows breaks.
SELECT transaction_id, rule_name, min(load_timestamp) AS first_seen
FROM (
    SELECT transaction_id, load_timestamp,
           unnest([if(least(total_amount, unit_price) <= 0, 'INVALID_AMOUNT', NULL),
                   if(transaction_date < opening_date, 'PRE_OPENING', NULL),
                   if(stores.store_id IS NULL, 'UNKNOWN_STORE', NULL),
                   if(products.item_id IS NULL, 'UNKNOWN_ITEM', NULL),
                   if(loyalty_card AND coalesce(customer_id, '') = '', 'CARD_WITHOUT_ID', NULL)])
               AS rule_name
    FROM pos_feed LEFT JOIN stores USING (store_id) LEFT JOIN products USING (item_id)
)
WHERE rule_name IS NOT NULL
GROUP BY ALL
