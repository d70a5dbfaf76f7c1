-- The store dimension without its surrogate key.
SELECT * FROM stores
UNION ALL BY NAME
SELECT NULL AS store_id
