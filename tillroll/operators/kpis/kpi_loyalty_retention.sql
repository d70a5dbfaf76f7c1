-- Share of each month's loyalty customers who are back the month after.
WITH visits AS (SELECT DISTINCT customer_id, month_start FROM ${loyalty_receipts}),
months AS (
    SELECT (earlier.month_start + INTERVAL 1 MONTH)::DATE AS period_start,
           count(*) AS previous_active, count(later.customer_id) AS retained
    FROM visits earlier
    LEFT JOIN visits later
      ON later.customer_id = earlier.customer_id
     AND later.month_start = earlier.month_start + INTERVAL 1 MONTH
    GROUP BY ALL
)
SELECT this.*, 100 * this.retained / this.previous_active AS kpi_value,
       if(kpi_value >= 40, 'MET', 'MISSED') AS target_status,
       kpi_value IN (0, 100) AS data_alert,
       (20 * (earlier.retained * this.previous_active - this.retained * earlier.previous_active)
           > this.previous_active * earlier.previous_active) IS TRUE AS drop_alert
FROM months this
LEFT JOIN months earlier ON earlier.period_start = this.period_start - INTERVAL 1 MONTH
WHERE this.period_start <= (SELECT max(transaction_date) FROM pos_transactions)
