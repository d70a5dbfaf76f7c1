-- Each fed receipt's latest header against its first, in the history or the feed, by store.
WITH originals AS (
    SELECT DISTINCT ON (transaction_id) *
    FROM (FROM pos_feed UNION ALL BY NAME FROM pos_transactions)
    ORDER BY load_timestamp NULLS FIRST, feed_id
), first_loads AS (
    SELECT (transaction_id, status, total_amount, transaction_date) AS version,
           epoch(min(load_timestamp)) AS seconds
    FROM pos_feed
    GROUP BY ALL
), compared AS (
    SELECT latest.store_id,
           latest.status IS DISTINCT FROM original.status AS new_status,
           latest.total_amount IS DISTINCT FROM original.total_amount AS new_total,
           latest.transaction_date <> original.transaction_date AS new_date,
           new_status OR new_total OR new_date AS differs,
           (reached.seconds - coalesce(began.seconds, epoch(original.transaction_date))) / 3600
               AS hours
    FROM ${fed_headers} latest
    JOIN originals original USING (transaction_id)
    JOIN first_loads reached ON reached.version IS NOT DISTINCT FROM
        (transaction_id, latest.status, latest.total_amount, latest.transaction_date)
    LEFT JOIN first_loads began ON began.version IS NOT DISTINCT FROM
        (transaction_id, original.status, original.total_amount, original.transaction_date)
)
SELECT store_id, count(*) AS receipts,
       count(*) FILTER (differs) AS corrected,
       count(*) FILTER (new_status) AS status_changed,
       count(*) FILTER (new_total) AS total_changed,
       count(*) FILTER (new_date) AS date_changed,
       max(hours) FILTER (differs) AS slowest_hours
FROM compared
GROUP BY store_id
