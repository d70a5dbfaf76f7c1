-- Each item of the history and the feed under its receipt's current header, with its dimensions.
WITH headers AS MATERIALIZED ${merged_receipts},
judged AS (
    WITH pos_transactions AS (FROM headers)
    SELECT receipt.*, exclusion_reason, promo_name
    FROM ${pseudonymous_receipts} receipt
    JOIN ${flag_exclusions} USING (transaction_id)
    JOIN ${receipt_promotions} USING (transaction_id)
)
SELECT transaction_id, item.item_id, judged.transaction_date, country, category,
       judged.customer_hash, cohort_month, promo_name, judged.status, judged.total_amount,
       quantity, line_amount, exclusion_reason
FROM ${merged_lines} item
JOIN judged USING (transaction_id)
LEFT JOIN stores ON stores.store_id = judged.store_id
LEFT JOIN products USING (item_id)
LEFT JOIN ${merged_customers} USING (customer_hash)
