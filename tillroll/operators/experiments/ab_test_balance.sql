-- Each arm's stores and their trade in the 56 days before their test.
WITH members AS ${experiment_participants},
arms AS (
    SELECT promo_name, variant, count(*) AS store_count, avg(size_sqm) AS mean_size_sqm
    FROM members LEFT JOIN stores USING (store_id)
    GROUP BY ALL
), lead_in AS (
    SELECT promo_name, variant, total_amount, loyalty_card
    FROM members JOIN ${completed_receipts} USING (store_id)
    WHERE first_day - transaction_date BETWEEN 1 AND 56
)
SELECT promo_name, variant, store_count, mean_size_sqm,
       count(total_amount) AS receipts,
       coalesce(sum(total_amount), 0)::DOUBLE / (56 * store_count) AS gmv_per_store_day,
       sum(total_amount)::DOUBLE / receipts AS avg_ticket,
       100 * count(*) FILTER (loyalty_card) / nullif(receipts, 0) AS loyalty_pct
FROM arms LEFT JOIN lead_in USING (promo_name, variant)
GROUP BY promo_name, variant, store_count, mean_size_sqm
