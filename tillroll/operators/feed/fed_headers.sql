-- The latest feed row of each receipt.
SELECT * FROM pos_feed
QUALIFY row_number() OVER (
    PARTITION BY transaction_id ORDER BY load_timestamp DESC, feed_id DESC) = 1
