-- Minutes from sale to load on each receipt's first arrival, by store.
WITH arrivals AS (
    SELECT store_id, (epoch_us(load_timestamp) - epoch_us(event_ts)) / 60000000 AS minutes
    FROM pos_feed
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY load_timestamp, feed_id) = 1
)
SELECT store_id, count(*) AS receipts,
       quantile_cont(minutes, 0.5) AS median_minutes,
       quantile_cont(minutes, 0.95) AS p95_minutes,
       max(minutes) AS max_minutes,
       count(*) FILTER (minutes > 120) AS over_2h,
       count(*) FILTER (minutes > 180) AS over_3h,
       count(*) FILTER (minutes < 0) AS clock_ahead
FROM arrivals
GROUP BY store_id
