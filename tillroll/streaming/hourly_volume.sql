-- Receipts per store and hour of sale with a row loaded within three hours, and the others.
SELECT store_id, to_timestamp(floor(epoch(event_ts) / 3600) * 3600) AS hour_start,
       count(DISTINCT transaction_id) FILTER (load_timestamp <= event_ts + INTERVAL 3 HOUR)
           AS receipts,
       count(DISTINCT transaction_id) - receipts AS late_receipts
FROM pos_feed
GROUP BY 1, 2
