-- Monthly margin of each category as a percentage of its sales.
WITH months AS (
    SELECT date_trunc('month', transaction_date)::DATE AS period_start, category,
           sum(line_amount) AS gmv, sum(cost::DECIMAL(38, 2) * quantity) AS total_cost
    FROM ${sold_lines} JOIN products USING (item_id)
    GROUP BY ALL
), bands(category, low, high) AS (
    VALUES ('Alimentos', 18, 25), ('Electrónica', 12, 18), ('Ropa', 35, 45), ('Hogar', 28, 35)
)
SELECT months.*,
       ((gmv - total_cost) * 10000)::HUGEINT / nullif((gmv * 100)::HUGEINT, 0) AS kpi_value,
       CASE kpi_value BETWEEN low AND high WHEN true THEN 'MET' WHEN false THEN 'MISSED' END
           AS target_status,
       (kpi_value NOT BETWEEN 0 AND 80) IS TRUE AS data_alert
FROM months LEFT JOIN bands USING (category)
