-- Store days over the items of the history and the feed that are not excluded.
SELECT store_id, transaction_date, sum(items)::BIGINT AS fact_rows, count(*) AS receipts,
       sum(total_amount) AS gmv, sum(worth) AS line_amount
FROM (SELECT transaction_id, count(*) AS items, sum(line_amount) AS worth
      FROM ${merged_star_rows} WHERE exclusion_reason IS NULL GROUP BY ALL)
JOIN ${merged_receipts} USING (transaction_id)
GROUP BY ALL
