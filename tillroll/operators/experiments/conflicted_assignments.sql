-- The date ranges of stores in both arms; an open range never ends.
SELECT store_id, start_date, coalesce(end_date, 'infinity'::DATE) AS end_date
FROM store_promotions SEMI JOIN ${ab_assignment_conflicts} USING (store_id)
