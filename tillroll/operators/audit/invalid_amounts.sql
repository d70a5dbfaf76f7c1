-- Receipt lines whose price, or whose receipt's total, is not positive.
SELECT transaction_id, total_amount, item_id, unit_price, was_on_promo,
       CASE sign(total_amount) WHEN 0 THEN 'ZERO' WHEN -1 THEN 'NEGATIVE' END AS total_issue,
       CASE sign(unit_price) WHEN 0 THEN 'ZERO' WHEN -1 THEN 'NEGATIVE' END AS price_issue
FROM pos_transactions LEFT JOIN transaction_items USING (transaction_id)
WHERE total_amount <= 0 OR unit_price <= 0
