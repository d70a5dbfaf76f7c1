-- All fact rows by month, store country, product category and vendor tier.
SELECT date_trunc('month', transaction_date)::DATE AS month_start, stores.country, category, tier,
       count(*) AS fact_rows,
       count(*) FILTER (customer_id NOT IN ('', 'CUST_00000')) AS identified_rows,
       sum(quantity)::BIGINT AS units,
       sum(line_amount) AS line_amount
FROM ${receipt_items}
LEFT JOIN stores USING (store_id)
LEFT JOIN products USING (item_id)
LEFT JOIN vendor_master USING (vendor_id)
GROUP BY ALL
