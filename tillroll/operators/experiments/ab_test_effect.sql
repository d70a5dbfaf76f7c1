-- Mean change of daily sales on the 56 days before the test, per arm, with Welch's t.
WITH totals AS (
    SELECT promo_name, variant, store_id, last_day - first_day + 1 AS days,
           sum(total_amount) FILTER (first_day - transaction_date BETWEEN 1 AND 56) AS earlier,
           sum(if(transaction_date BETWEEN first_day AND last_day, total_amount, 0)) AS during
    FROM ${experiment_participants} JOIN ${completed_receipts} USING (store_id)
    GROUP BY ALL
), changes AS (
    SELECT promo_name,
           (10000 * (during * 56 - earlier * days))::HUGEINT / (100 * earlier * days)::HUGEINT
               AS change,
           if(variant = 'CONTROL', change, NULL) AS control,
           if(variant = 'TREATMENT', change, NULL) AS treated
    FROM totals
    WHERE days > 0 AND earlier > 0
)
SELECT promo_name, count(control) AS control_stores, count(treated) AS treatment_stores,
       avg(control) AS control_change, avg(treated) AS treatment_change,
       avg(treated) - avg(control) AS effect,
       effect / nullif(sqrt(var_samp(control) / count(control)
                            + var_samp(treated) / count(treated)), 0) AS t_stat
FROM changes
GROUP BY promo_name
