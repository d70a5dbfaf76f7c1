-- Every day of the sales history.
SELECT strftime(full_date, '%Y%m%d')::INT AS date_key, full_date,
       day(full_date)::INT AS day, month(full_date)::INT AS month, year(full_date)::INT AS year,
       quarter(full_date)::INT AS quarter, weekofyear(full_date)::INT AS week_of_year,
       isodow(full_date) > 5 AS is_weekend
FROM (
    SELECT unnest(generate_series(min(transaction_date), max(transaction_date), INTERVAL 1 DAY))
               ::DATE AS full_date
    FROM pos_transactions
)
