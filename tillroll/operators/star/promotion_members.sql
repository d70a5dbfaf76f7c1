-- The promotion dimension without its surrogate key.
SELECT DISTINCT * FROM store_promotions
UNION ALL BY NAME
SELECT NULL AS store_id
