-- The excluded receipts of each store by reason, against all of its receipts.
SELECT store_id, exclusion_reason,
       count(*) AS receipts,
       coalesce(sum(total_amount), 0) AS amount,
       min(transaction_date) AS first_day,
       max(transaction_date) AS last_day,
       100 * count(*) / (SELECT count(*) FROM pos_transactions WHERE store_id = flagged.store_id)
           AS share_pct
FROM ${flag_exclusions} flagged
WHERE is_excluded
GROUP BY store_id, exclusion_reason
