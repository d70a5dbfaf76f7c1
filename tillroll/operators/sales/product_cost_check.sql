-- Products sold whose cost is missing, zero or implausible beside their price.
WITH totals AS (
    SELECT item_id, vendor_id, category, cost,
           sum(quantity)::BIGINT AS units,
           sum(line_amount) AS gmv,
           sum(line_amount - cost::DECIMAL(38, 2) * quantity) AS margin
    FROM ${sold_lines} JOIN products USING (item_id)
    WHERE line_amount IS NOT NULL
    GROUP BY ALL
)
SELECT * EXCLUDE (margin),
       100 * margin::DOUBLE / nullif(gmv, 0)::DOUBLE AS margin_pct,
       CASE WHEN cost IS NULL THEN 'NO_COST'
            WHEN cost = 0 THEN 'ZERO_COST'
            WHEN sign(margin) * sign(gmv) < 0 THEN 'NEGATIVE_MARGIN'
            WHEN sign(5 * margin - 4 * gmv) * sign(gmv) > 0 THEN 'HIGH_MARGIN' END AS issue
FROM totals
WHERE issue IS NOT NULL
