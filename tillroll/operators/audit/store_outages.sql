-- Runs of consecutive days on which an open, listed store has no receipt.
WITH dark AS (
    SELECT store_id, day::DATE AS dark_day,
           greatest(opening_date, DATE '2024-01-01') AS due,
           day::DATE - (row_number() OVER (PARTITION BY store_id ORDER BY day))::INT AS run
    FROM stores store,
         generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2025-06-30', INTERVAL 1 DAY) days(day)
    WHERE (day < opening_date) IS NOT TRUE
      AND NOT EXISTS (FROM pos_transactions
                      WHERE store_id = store.store_id AND transaction_date = day)
)
SELECT store_id, min(dark_day) AS first_day, max(dark_day) AS last_day, count(*)::INT AS dark_days,
       if(last_day = DATE '2025-06-30',
          if(first_day = due, 'NEVER_SOLD', 'STOPPED'),
          if(first_day = due, 'LATE_START', 'INTERRUPTION')) AS kind
FROM dark
GROUP BY store_id, due, run
