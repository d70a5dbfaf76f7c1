-- Fact rows by month, the customer's cohort and the reason for their exclusion.
WITH receipts AS (
    SELECT transaction_id, customer_id, count(*) AS items, sum(line_amount) AS worth
    FROM ${receipt_items} GROUP BY ALL
)
SELECT date_trunc('month', transaction_date)::DATE AS month_start, cohort_month, exclusion_reason,
       sum(items)::BIGINT AS fact_rows, count(*) AS receipts,
       count(DISTINCT member.customer_id) AS customers,
       sum(total_amount) AS gmv, sum(worth) AS line_amount
FROM receipts JOIN ${flag_exclusions} USING (transaction_id)
LEFT JOIN ${customer_members} member ON member.customer_id = sha256(receipts.customer_id)
GROUP BY ALL
