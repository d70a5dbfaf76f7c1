-- First-half growth of stores open for 13 months, ranked within their format.
-- Ratios are cut off in integers one digit past the places kept, so they are rounded only once.
WITH halves AS (
    SELECT store_id, country, format, store_name,
           coalesce(sum(total_amount) FILTER (year(transaction_date) = 2024), 0) AS earlier,
           coalesce(sum(total_amount) FILTER (year(transaction_date) = 2025), 0) AS later
    FROM ${valid_sales} JOIN stores USING (store_id)
    WHERE opening_date <= DATE '2023-12-01' AND quarter(transaction_date) <= 2
    GROUP BY ALL
), compared AS (
    SELECT *,
           round((((later - earlier) * 10000000)::HUGEINT
                  // nullif((earlier * 100)::HUGEINT, 0))::DECIMAL(34, 0) * 0.001, 2) AS growth
    FROM halves
    WHERE earlier + later > 0
)
SELECT store_id, country, format, store_name,
       earlier AS gmv_anio_anterior,
       later AS gmv_anio_actual,
       growth::DOUBLE AS comp_sales_growth_pct,
       (rank() OVER (PARTITION BY format ORDER BY growth DESC NULLS LAST))::INT
           AS ranking_en_formato
FROM compared
