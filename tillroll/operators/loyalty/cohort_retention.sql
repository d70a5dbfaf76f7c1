-- Share of each cohort that buys 0, 1, 2, 3 and 6 months on, and its spend per active customer.
WITH aged AS (
    SELECT *, min(month_start) OVER (PARTITION BY customer_id) AS cohort_month
    FROM ${loyalty_sales}
), cells AS (
    SELECT cohort_month, date_diff('month', cohort_month, month_start) AS age,
           count(DISTINCT customer_id) AS active, sum(total_amount) AS spend
    FROM aged
    GROUP BY ALL
), rates AS (
    SELECT cohort_month, age, max(active) OVER (PARTITION BY cohort_month) AS cohort_size,
           round((active * 10000 // cohort_size)::DECIMAL(30, 0) * 0.01, 1)::DOUBLE AS share,
           round(((spend * 1000)::HUGEINT // active)::DECIMAL(34, 0) * 0.001, 2)::DOUBLE AS ticket
    FROM cells
)
SELECT cohort_month, cohort_size,
       max(if(age = 0, share, 0)) AS mes_0_pct,
       max(if(age = 1, share, 0)) AS mes_1_pct,
       max(if(age = 2, share, 0)) AS mes_2_pct,
       max(if(age = 3, share, 0)) AS mes_3_pct,
       max(if(age = 6, share, 0)) AS mes_6_pct,
       max(ticket) FILTER (age = 0) AS ticket_mes_0,
       max(ticket) FILTER (age = 1) AS ticket_mes_1,
       max(ticket) FILTER (age = 2) AS ticket_mes_2,
       max(ticket) FILTER (age = 3) AS ticket_mes_3,
       max(ticket) FILTER (age = 6) AS ticket_mes_6
FROM rates
GROUP BY ALL
