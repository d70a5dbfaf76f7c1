-- Each receipt's covering assignments, named if there is just one. The surrogate key is left out.
SELECT transaction_id, count(span.store_id)::INT AS matches,
       if(count(span.store_id) = 1, max(span.promo_name), NULL) AS promo_name,
       if(count(span.store_id) = 1, max(span.variant), NULL) AS variant
FROM pos_transactions receipt
LEFT JOIN (SELECT DISTINCT * FROM store_promotions) span
  ON span.store_id = receipt.store_id
 AND transaction_date BETWEEN start_date AND coalesce(end_date, 'infinity'::DATE)
GROUP BY transaction_id
