-- Items of the receipts that are not excluded, with category and vendor.
SELECT transaction_id, item_id, item.transaction_date, item.store_id, status, category,
       coalesce(vendor_name, 'Vendor Desconocido') AS vendor_name,
       quantity, line_amount, was_on_promo
FROM ${receipt_items} item
JOIN ${flag_exclusions} USING (transaction_id)
LEFT JOIN products USING (item_id)
LEFT JOIN vendor_master USING (vendor_id)
WHERE NOT is_excluded
