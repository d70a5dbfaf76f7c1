-- Whole trading hours from each listed store's last sale to the latest load, counted one by one.
WITH seen AS (
    SELECT store_id, max(event_ts) AS last_event_ts, max(load_timestamp) AS last_load_timestamp,
           (SELECT epoch_us(max(load_timestamp)) // 3600000000 FROM pos_feed) AS clock
    FROM stores LEFT JOIN pos_feed USING (store_id)
    GROUP BY store_id
), counted AS (
    SELECT * EXCLUDE (clock),
           len([hour FOR hour IN range(epoch_us(last_event_ts) // 3600000000 + 1, clock)
                IF hour % 24 >= 6]) AS silent_hours
    FROM seen
)
SELECT *, (silent_hours < 4) IS NOT TRUE AS is_silent FROM counted
