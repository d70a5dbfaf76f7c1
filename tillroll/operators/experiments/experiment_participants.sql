-- Stores that kept to one arm, with the first and last day of their test in each experiment.
SELECT promo_name, variant, store_id, min(start_date) AS first_day,
       least(max(coalesce(end_date, DATE '2025-06-30')), DATE '2025-06-30') AS last_day
FROM store_promotions ANTI JOIN ${ab_assignment_conflicts} USING (store_id)
WHERE variant IN ('CONTROL', 'TREATMENT')
GROUP BY ALL
