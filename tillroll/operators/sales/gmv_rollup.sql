-- Monthly totals at four levels, from the chain down to a store.
SELECT date_trunc('month', transaction_date)::DATE AS month_start,
       scope,
       if(depth >= 1, store.country, NULL) AS country,
       if(depth >= 2, store.format, NULL) AS format,
       if(depth >= 3, store.store_id, NULL) AS store_id,
       count(*) AS receipts,
       sum(total_amount) AS gmv,
       sum(total_amount)::DOUBLE / count(*) AS avg_ticket,
       count(DISTINCT customer_id) FILTER (loyalty_card AND customer_id NOT IN ('', 'CUST_00000'))
           AS loyalty_customers
FROM ${valid_sales} sale JOIN stores store USING (store_id),
     (VALUES ('chain', 0), ('country', 1), ('format', 2), ('store', 3)) levels(scope, depth)
GROUP BY 1, 2, 3, 4, 5
