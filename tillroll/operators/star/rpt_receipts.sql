-- Receipts that have lines and are not excluded.
SELECT transaction_id, receipt.transaction_date, receipt.store_id, status,
       receipt.total_amount AS gmv,
       count(DISTINCT item_id) AS item_count,
       sum(quantity)::BIGINT AS units,
       sum(line_amount) AS line_amount
FROM pos_transactions receipt
JOIN ${flag_exclusions} USING (transaction_id)
JOIN ${valued_lines} USING (transaction_id)
WHERE NOT is_excluded
GROUP BY ALL
