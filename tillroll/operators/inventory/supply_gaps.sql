-- The unlikely gaps of a listed item in all stores together.
WITH days AS (
    SELECT item_id, 'chain' AS store_id, day, sum(gmv) AS gmv FROM ${daily_item_sales}
    GROUP BY item_id, day
)
SELECT gaps.* EXCLUDE (store_id), vendor_id FROM ${unlikely_gaps} gaps JOIN products USING (item_id)
