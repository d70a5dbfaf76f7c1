-- The history's receipt items with the feed's latest lines in place.
SELECT transaction_id, item_id, transaction_date, store_id, status, total_amount,
       quantity::BIGINT AS quantity, line_amount, load_timestamp
FROM (
    SELECT * FROM ${fed_items}
    UNION ALL BY NAME
    SELECT * FROM ${receipt_items} ANTI JOIN pos_feed USING (transaction_id, item_id)
)
