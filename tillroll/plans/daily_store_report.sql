-- Store days over the fed lines that pass the staging tests and are not excluded.
WITH counted AS (
    SELECT *, row_number() OVER (PARTITION BY store_id, transaction_date, transaction_id
                                 ORDER BY load_timestamp DESC, feed_id DESC) AS age
    FROM ${fed_items} line JOIN stores USING (store_id) JOIN products USING (item_id)
    WHERE line_amount IS NOT NULL
      AND total_amount <> 0
      AND (transaction_date < opening_date) IS NOT TRUE
      AND NOT EXISTS (FROM ${conflicted_assignments}
                      WHERE store_id = line.store_id
                        AND transaction_date BETWEEN start_date AND end_date)
)
SELECT store_id, transaction_date, count(*) AS fact_rows,
       count(DISTINCT transaction_id) AS receipts,
       sum(line_amount) AS line_amount,
       sum(total_amount) FILTER (age = 1) AS gmv
FROM counted
GROUP BY ALL
