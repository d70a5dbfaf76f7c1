-- Second-quarter sales per square metre, with each format's bottom quartile flagged.
WITH totals AS (
    SELECT store_id, sum(total_amount) AS gmv, count(*) AS receipts
    FROM ${valid_sales}
    WHERE date_trunc('quarter', transaction_date) = DATE '2025-04-01'
    GROUP BY ALL
), sized AS (
    SELECT *, nullif(size_sqm, 0) AS area,
           round(((gmv * 1000)::HUGEINT // area)::DECIMAL(34, 0) * 0.001, 2) AS density
    FROM totals JOIN stores USING (store_id)
)
SELECT store_id, store_name, country, format, size_sqm,
       gmv AS gmv_trimestre,
       density::DOUBLE AS gmv_por_m2,
       round((receipts * 100000 // area)::DECIMAL(30, 0) * 0.00001, 4)::DOUBLE
           AS transacciones_por_m2,
       round(((gmv * 1000)::HUGEINT // receipts)::DECIMAL(34, 0) * 0.001, 2)::DOUBLE
           AS ticket_promedio,
       receipts AS num_transacciones,
       (rank() OVER (peers ORDER BY density DESC NULLS LAST))::INT AS ranking_en_formato,
       if((density * 100)::DOUBLE < quantile_cont((density * 100)::DOUBLE, 0.25) OVER peers,
          'BAJO_RENDIMIENTO', 'NORMAL') AS estado_rendimiento
FROM sized
WINDOW peers AS (PARTITION BY format)
