-- The lines of valid sales, with their store and date.
SELECT line.*, sale.store_id, sale.transaction_date
FROM ${valued_lines} line JOIN ${valid_sales} sale USING (transaction_id)
