-- Receipts by card flag and blank customer id.
SELECT loyalty_card, id_blank, count(*) AS receipts,
       100 * count(*) / (SELECT count(*) FROM pos_transactions) AS share_pct,
       if(id_blank, loyalty_card IS FALSE, loyalty_card IS TRUE) AS consistent
FROM (SELECT loyalty_card, coalesce(customer_id, '') = '' AS id_blank FROM pos_transactions)
GROUP BY loyalty_card, id_blank
