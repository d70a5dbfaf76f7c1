-- The product dimension without its surrogate keys.
SELECT * EXCLUDE (vendor_id),
       coalesce(vendor_id IN (SELECT vendor_id FROM vendor_master), false) AS vendor_known
FROM products
UNION ALL BY NAME
SELECT false AS vendor_known
