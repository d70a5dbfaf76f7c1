-- Quarterly margin over cost of each vendor.
WITH quarters AS (
    SELECT date_trunc('quarter', transaction_date)::DATE AS period_start, vendor_id,
           coalesce(vendor_name, 'Vendor Desconocido') AS vendor_name,
           sum(line_amount) AS gmv, sum(cost::DECIMAL(38, 2) * quantity) AS total_cost
    FROM ${sold_lines} JOIN products USING (item_id) LEFT JOIN vendor_master USING (vendor_id)
    GROUP BY ALL
)
SELECT *, ((gmv - total_cost) * 100)::HUGEINT / nullif((total_cost * 100)::HUGEINT, 0) AS kpi_value,
       CASE WHEN kpi_value >= 1.5 THEN 'MET'
            WHEN kpi_value >= 1 THEN 'MISSED'
            WHEN kpi_value < 1 THEN 'REVIEW' END AS target_status,
       (kpi_value = 0 OR kpi_value > 10) IS TRUE AS data_alert
FROM quarters
