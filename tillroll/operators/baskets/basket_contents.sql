-- The distinct items of each valid sale.
SELECT transaction_id, item_id, bool_or(was_on_promo IS TRUE) AS on_offer
FROM ${sold_lines}
GROUP BY ALL
