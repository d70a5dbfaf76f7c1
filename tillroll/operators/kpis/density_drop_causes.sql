-- Alerted store weeks, with selling days, receipts per day and ticket against the week before.
WITH weeks AS (
    SELECT store_id, date_trunc('week', transaction_date)::DATE AS period_start,
           count(DISTINCT transaction_date) AS days,
           count(*) AS receipts,
           sum(total_amount) AS taken,
           (taken * 100)::HUGEINT AS cents
    FROM ${valid_sales}
    GROUP BY 1, 2
)
SELECT alert.store_id, alert.period_start, earlier.taken AS gmv_before, gmv,
       coalesce(this.days, 0) / earlier.days AS days_ratio,
       (this.receipts * earlier.days) / (earlier.receipts * this.days) AS traffic_ratio,
       (this.cents * earlier.receipts) / (earlier.cents * this.receipts) AS ticket_ratio,
       CASE WHEN alert.period_start + 6 > (SELECT max(transaction_date) FROM ${valid_sales})
            THEN 'INCOMPLETE_WEEK'
            WHEN ticket_ratio < least(days_ratio, traffic_ratio) THEN 'SMALLER_TICKET'
            WHEN traffic_ratio < days_ratio THEN 'FEWER_RECEIPTS'
            ELSE 'MISSING_DAYS' END AS cause
FROM ${kpi_gmv_per_sqm} alert
LEFT JOIN weeks this USING (store_id, period_start)
JOIN weeks earlier
  ON earlier.store_id = alert.store_id AND earlier.period_start = alert.period_start - 7
WHERE data_alert
