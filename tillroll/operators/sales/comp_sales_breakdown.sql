-- The first-half change of mature stores, split into a traffic part and a ticket part.
WITH visits AS (
    SELECT store_id,
           count(*) FILTER (year(transaction_date) = 2024) AS receipts_prior,
           count(*) FILTER (year(transaction_date) = 2025) AS receipts_current
    FROM ${valid_sales}
    WHERE quarter(transaction_date) <= 2
    GROUP BY store_id
)
SELECT store_id, format, receipts_prior, receipts_current,
       gmv_anio_actual - gmv_anio_anterior AS gmv_change,
       round(((gmv_anio_anterior * 1000)::HUGEINT * (receipts_current - receipts_prior)
              // receipts_prior)::DECIMAL(34, 0) * 0.001, 2)::DECIMAL(38, 2) AS traffic_effect,
       gmv_change - traffic_effect AS ticket_effect
FROM ${comp_sales} JOIN visits USING (store_id)
WHERE receipts_prior > 0
