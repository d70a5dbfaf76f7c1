-- Receipts of each listed store in each of the 70 watched days' hours, and the mean so far.
WITH hours AS (
    SELECT store_id, epoch(DATE '2025-06-23')::BIGINT // 3600 + unnest(range(70 * 24)) AS hour
    FROM stores
), volumes AS (
    SELECT hours.store_id, hour, count(DISTINCT transaction_id) AS received
    FROM hours
    LEFT JOIN pos_feed feed
      ON feed.store_id = hours.store_id AND epoch_us(event_ts) // 3600000000 = hour
    GROUP BY ALL
)
SELECT store_id, to_timestamp(hour * 3600) AS hour_start, received,
       avg(received) OVER (PARTITION BY store_id, hour % 24 ORDER BY hour
                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS expected,
       received / nullif(expected, 0) AS received_ratio
FROM volumes
