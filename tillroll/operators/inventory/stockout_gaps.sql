-- Gaps of listed products, valued at the mean of the selling days in the 31 days up to their start.
WITH levels AS (
    SELECT store_id, item_id, gap_start, gap_end, gap_days,
           round((sum(units) * 1000 // count(units))::DECIMAL(34, 0) * 0.001, 2) AS mean_units,
           round(((sum(gmv) * 1000)::HUGEINT // count(gmv))::DECIMAL(34, 0) * 0.001, 2) AS mean_gmv
    FROM ${sales_gaps} JOIN ${daily_item_sales} USING (store_id, item_id)
    WHERE gap_start - day BETWEEN 0 AND 30
    GROUP BY ALL
)
SELECT store_id, item_id, item_name, category, gap_start, gap_end, gap_days,
       mean_units::DOUBLE AS avg_daily_units,
       mean_gmv::DECIMAL(38, 2) AS avg_daily_gmv,
       mean_gmv::DECIMAL(38, 2) * gap_days AS gmv_estimado_perdido
FROM levels JOIN products USING (item_id)
