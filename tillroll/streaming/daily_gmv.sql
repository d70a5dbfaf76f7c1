-- Daily sales of each store by the latest header of every fed receipt.
SELECT store_id, transaction_date, count(*) AS receipts, sum(total_amount) AS gmv,
       sum(total_amount)::DOUBLE / count(*) AS avg_ticket,
       100 * count(*) FILTER (loyalty_card) / count(*) AS loyalty_pct
FROM ${fed_headers}
WHERE status = 'COMPLETED' AND total_amount > 0
GROUP BY ALL
