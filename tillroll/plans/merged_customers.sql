-- Everyone in the history or the feed, dated by current headers. The surrogate key is left out.
WITH ids AS (
    SELECT customer_id, bool_and(from_feed) AS is_new
    FROM (SELECT customer_id, false AS from_feed FROM pos_transactions
          UNION ALL
          SELECT customer_id, true FROM pos_feed)
    WHERE customer_id NOT IN ('', 'CUST_00000')
    GROUP BY customer_id
), firsts AS (
    SELECT customer_id, min(transaction_date) AS first_tx_date
    FROM ${merged_receipts}
    WHERE loyalty_card AND status = 'COMPLETED' AND total_amount > 0
    GROUP BY customer_id
)
SELECT sha256(customer_id) AS customer_hash, is_new, first_tx_date,
       date_trunc('month', first_tx_date)::DATE AS cohort_month
FROM ids LEFT JOIN firsts USING (customer_id)
