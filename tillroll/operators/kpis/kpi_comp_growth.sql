-- Monthly and quarterly growth on a year earlier, for stores open for 13 months.
WITH sales AS ${valid_sales},
periods AS (
    SELECT grain, date_trunc(grain, transaction_date)::DATE AS start, store_id,
           sum(total_amount) AS gmv
    FROM sales, (VALUES ('month'), ('quarter')) grains(grain)
    GROUP BY ALL
), compared AS (
    SELECT grain, (start + INTERVAL 1 YEAR)::DATE AS period_start, store_id, country,
           gmv AS gmv_prior,
           (SELECT coalesce(sum(gmv), 0) FROM periods
            WHERE grain = earlier.grain AND store_id = earlier.store_id
              AND start = earlier.start + INTERVAL 1 YEAR) AS gmv_current
    FROM periods earlier JOIN stores USING (store_id)
    WHERE opening_date <= start - INTERVAL 1 MONTH
      AND start + INTERVAL 1 YEAR <= (SELECT max(transaction_date) FROM sales)
), reduced AS (
    SELECT *, (gmv_current * 100)::HUGEINT AS above, (gmv_prior * 100)::HUGEINT AS below,
           [above // gcd(above, below), below // gcd(above, below)] AS fraction
    FROM compared
)
SELECT grain, period_start, store_id, gmv_prior, gmv_current,
       100 * (above - below) / below AS kpi_value,
       if(grain = 'month', if(100 * above >= 103 * below, 'MET', 'MISSED'), NULL) AS target_status,
       count(country) OVER peers > 1 AND count(DISTINCT fraction) OVER peers = 1 AS data_alert
FROM reduced
WINDOW peers AS (PARTITION BY grain, period_start, country)
