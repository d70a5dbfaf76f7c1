-- The unlikely gaps of an item in a store.
WITH days AS ${daily_item_sales}
SELECT * FROM ${unlikely_gaps}
