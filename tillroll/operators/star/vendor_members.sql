-- The vendor dimension without its surrogate key.
SELECT * FROM vendor_master
UNION ALL BY NAME
SELECT 'Vendor Desconocido' AS vendor_name
