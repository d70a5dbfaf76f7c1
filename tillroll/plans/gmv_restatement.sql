-- The store KPIs by header totals beside those by line sums.
WITH restated AS MATERIALIZED (
    SELECT * REPLACE ((SELECT sum(line_amount) FROM ${valued_lines}
                       WHERE transaction_id = receipt.transaction_id) AS total_amount)
    FROM pos_transactions receipt
)
SELECT kpi_no, store_id, period_start,
       by_header.kpi_value AS header_value, by_lines.kpi_value AS line_value,
       by_header.target_status AS header_status, by_lines.target_status AS line_status,
       header_status IS DISTINCT FROM line_status AS status_changed
FROM ${store_kpis} by_header
FULL JOIN (WITH pos_transactions AS (FROM restated) FROM ${store_kpis}) by_lines
    USING (kpi_no, store_id, period_start)
