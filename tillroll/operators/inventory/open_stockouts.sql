-- Listed items that a store last sold three or more days before the latest sale anywhere.
WITH days AS ${daily_item_sales},
latest AS (
    SELECT store_id, item_id, max(day) AS last_sale,
           ((SELECT max(transaction_date) FROM ${valid_sales}) - max(day))::INT AS open_days
    FROM days SEMI JOIN products USING (item_id)
    GROUP BY store_id, item_id
), levels AS (
    SELECT store_id, item_id, last_sale, open_days, count(*)::INT AS selling_days,
           round(((sum(gmv) * 1000)::HUGEINT // count(gmv))::DECIMAL(34, 0) * 0.001, 2)
               ::DECIMAL(38, 2) AS avg_daily_gmv
    FROM latest JOIN days USING (store_id, item_id)
    WHERE open_days >= 3 AND day >= last_sale - 30
    GROUP BY ALL
)
SELECT *, avg_daily_gmv * open_days AS lost_gmv FROM levels
