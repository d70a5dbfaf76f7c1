-- Daily and weekly spend per receipt of each listed store, without returns and zero amounts.
WITH periods AS (
    SELECT grain, date_trunc(grain, transaction_date)::DATE AS period_start, store_id,
           count(*) AS receipts, sum(total_amount) AS gmv,
           CASE format WHEN 'HIPERMERCADO' THEN 80 WHEN 'SUPERMERCADO' THEN 50
                       WHEN 'EXPRESS' THEN 25 WHEN 'DESCUENTO' THEN 20 END AS goal
    FROM pos_transactions JOIN stores USING (store_id), (VALUES ('day'), ('week')) grains(grain)
    WHERE total_amount <> 0 AND status IS DISTINCT FROM 'RETURNED'
    GROUP BY ALL
)
SELECT * EXCLUDE (goal), gmv::DOUBLE / receipts AS kpi_value,
       CASE gmv > goal * receipts WHEN true THEN 'MET' WHEN false THEN 'MISSED' END
           AS target_status,
       gmv NOT BETWEEN receipts AND 5000 * receipts AS data_alert
FROM periods
