-- Units and sales of each item on each day a store sold it.
SELECT store_id, item_id, transaction_date AS day, sum(quantity) AS units, sum(line_amount) AS gmv
FROM ${sold_lines}
GROUP BY ALL
