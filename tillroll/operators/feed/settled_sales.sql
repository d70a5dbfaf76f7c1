-- Each day's sales as loaded before 09:00 UTC of that day.
WITH settled AS (
    SELECT *, to_timestamp(epoch(transaction_date) + 9 * 3600) AS data_up_to
    FROM pos_feed
    WHERE load_timestamp < data_up_to
    QUALIFY row_number() OVER (
        PARTITION BY transaction_date, transaction_id
        ORDER BY load_timestamp DESC, feed_id DESC) = 1
)
SELECT transaction_date, store_id, count(*) AS receipts, sum(total_amount) AS gmv,
       sum(total_amount)::DOUBLE / count(*) AS avg_ticket, data_up_to
FROM settled
WHERE status = 'COMPLETED' AND total_amount > 0
GROUP BY ALL
