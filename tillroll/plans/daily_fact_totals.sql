-- The fact's totals for each day of the second quarter of 2025.
SELECT transaction_date, count(*) AS fact_rows, count(DISTINCT transaction_id) AS receipts,
       sum(quantity)::BIGINT AS units, sum(line_amount) AS line_amount
FROM ${receipt_items}
WHERE date_trunc('quarter', transaction_date) = DATE '2025-04-01'
GROUP BY ALL
