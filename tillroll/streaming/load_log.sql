-- What each load brought from each store.
SELECT load_timestamp, store_id, count(*) AS staged_rows,
       count(DISTINCT feed_id) AS messages, count(DISTINCT transaction_id) AS receipts,
       min(event_ts) AS first_event_ts, max(event_ts) AS last_event_ts
FROM pos_feed
GROUP BY ALL
