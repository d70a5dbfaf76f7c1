-- Every month of each cohort's life, by the format of the customer's first store.
WITH purchases AS ${loyalty_sales},
members AS (
    SELECT customer_id, month_start AS cohort_month, format
    FROM purchases LEFT JOIN stores USING (store_id)
    QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY transaction_date, transaction_id) = 1
), lives AS (
    SELECT *, unnest(generate_series(0, date_diff('month', cohort_month,
                     (SELECT max(month_start) FROM purchases))))::INT AS month_offset
    FROM members
), cells AS (
    SELECT cohort_month, format, month_offset,
           count(DISTINCT lives.customer_id) AS cohort_size,
           count(DISTINCT purchases.customer_id) AS active_customers,
           coalesce(sum(total_amount), 0) AS gmv
    FROM lives
    LEFT JOIN purchases
      ON purchases.customer_id = lives.customer_id
     AND month_start = cohort_month + to_months(month_offset)
    GROUP BY ALL
)
SELECT *, 100 * active_customers / cohort_size AS retention_pct,
       (sum(gmv) OVER (PARTITION BY cohort_month, format ORDER BY month_offset))::DOUBLE
           / cohort_size AS cumulative_gmv_per_customer
FROM cells
