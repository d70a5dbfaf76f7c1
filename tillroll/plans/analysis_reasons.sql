-- Why each analysis leaves a receipt out, once the rule on A/B conflicts has been withdrawn.
WITH hits AS (
    SELECT *,
           store_id IN (SELECT store_id FROM pos_transactions JOIN stores USING (store_id)
                        WHERE transaction_date < opening_date) AS early_store,
           store_id IN (SELECT store_id FROM ${ab_assignment_conflicts}) AS both_arms
    FROM ${flag_exclusions} LEFT JOIN stores USING (store_id)
)
SELECT transaction_id, store_id, transaction_date, exclusion_reason AS former_reporting_reason,
       CASE WHEN total_amount = 0 THEN 'ZERO_AMOUNT'
            WHEN transaction_date < opening_date THEN 'PRE_OPENING' END AS reporting_reason,
       CASE WHEN total_amount = 0 THEN 'ZERO_AMOUNT'
            WHEN early_store THEN 'PRE_OPENING_STORE' END AS sales_reason,
       coalesce(sales_reason, if(both_arms, 'AB_STORE', NULL)) AS experiment_reason
FROM hits
