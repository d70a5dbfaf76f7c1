-- The latest feed row of each item of each receipt, with what it is worth.
SELECT *, unit_price::DECIMAL(38, 2) * quantity AS line_amount
FROM pos_feed
WHERE item_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY transaction_id, item_id ORDER BY load_timestamp DESC, feed_id DESC) = 1
