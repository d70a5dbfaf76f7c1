-- Stores with more than one variant over all their assignments.
SELECT store_id,
       count(DISTINCT variant)::INT AS variant_count,
       list_sort(list_distinct(list(variant))) AS variants,
       count(*) AS assignments
FROM store_promotions
GROUP BY store_id
HAVING variant_count > 1
