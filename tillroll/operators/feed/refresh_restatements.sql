-- Daily GMV as loaded before 06:00 UTC of the next day, where the whole feed says otherwise.
WITH published AS (
    SELECT feed.*
    FROM (SELECT DISTINCT transaction_id, transaction_date AS day FROM pos_feed)
    JOIN pos_feed feed USING (transaction_id)
    WHERE load_timestamp < to_timestamp(epoch(day) + 30 * 3600)
    QUALIFY transaction_date = day AND row_number() OVER (
        PARTITION BY transaction_id, day ORDER BY load_timestamp DESC, feed_id DESC) = 1
), views AS (
    SELECT *, false AS is_final FROM published
    UNION ALL
    SELECT *, true FROM ${fed_headers}
)
SELECT store_id, transaction_date,
       sum(if(is_final, 0, total_amount)) AS gmv_published,
       sum(if(is_final, total_amount, 0)) AS gmv_final,
       gmv_final - gmv_published AS restatement
FROM views
WHERE status = 'COMPLETED' AND total_amount > 0
GROUP BY store_id, transaction_date
HAVING restatement <> 0
