-- Margin over cost, and units per day of the 547-day history, by vendor and category.
WITH totals AS (
    SELECT vendor_id, category,
           count(DISTINCT item_id) AS items,
           sum(quantity) AS units,
           sum(line_amount) AS earned,
           sum(cost::DECIMAL(38, 2) * quantity) AS paid
    FROM ${sold_lines} JOIN products USING (item_id)
    GROUP BY ALL
)
SELECT coalesce(vendor_name, 'Vendor Desconocido') AS vendor_name, vendor_id, category,
       items AS skus_activos,
       units::BIGINT AS total_units,
       earned AS gmv_total,
       paid AS costo_total,
       earned - paid AS margen_bruto,
       round((((earned - paid) * 10000000)::HUGEINT
              // nullif((paid * 100)::HUGEINT, 0))::DECIMAL(32, 0) * 0.00001, 4)::DOUBLE AS gmroi,
       round((units * 1000 // 547)::DECIMAL(34, 0) * 0.001, 2)::DOUBLE AS velocidad_uds_dia,
       if(gmroi < 1, 'GMROI_BAJO', 'OK') AS alerta_gmroi
FROM totals LEFT JOIN vendor_master USING (vendor_id)
