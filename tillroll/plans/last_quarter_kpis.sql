-- The scorecard of the receipts with lines, for the periods that overlap the last quarter.
WITH lined AS MATERIALIZED (
    FROM pos_transactions SEMI JOIN transaction_items USING (transaction_id)
)
SELECT * EXCLUDE (kpi_dimension, kpi_type, frequency)
FROM (WITH pos_transactions AS (FROM lined) FROM ${kpi_scorecard})
WHERE period_start BETWEEN if(frequency = 'Semanal', DATE '2025-03-31', DATE '2025-04-01')
                       AND DATE '2025-06-30'
