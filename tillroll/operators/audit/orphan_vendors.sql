-- Vendor ids missing from the master, with their products and lines by category.
SELECT vendor_id, category,
       count(DISTINCT item_id) AS product_count,
       count(transaction_id) AS line_count,
       coalesce(sum(line_amount), 0) AS line_amount
FROM products LEFT JOIN ${valued_lines} USING (item_id)
WHERE vendor_id IS NOT NULL AND vendor_id NOT IN (SELECT vendor_id FROM vendor_master)
GROUP BY ALL
