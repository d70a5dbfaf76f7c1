-- Each item of each receipt, with the receipt's header.
SELECT receipt.*, item_id,
       sum(quantity)::BIGINT AS quantity,
       max(unit_price) AS unit_price,
       sum(line_amount) AS line_amount,
       bool_or(was_on_promo IS TRUE) AS was_on_promo
FROM pos_transactions receipt JOIN ${valued_lines} USING (transaction_id)
GROUP BY ALL
