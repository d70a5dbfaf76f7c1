-- Successive selling days of a store and item with three or more empty days between them.
WITH days AS ${daily_item_sales}
SELECT this.store_id, this.item_id, this.day AS gap_start, following.day AS gap_end,
       (following.day - this.day - 1)::INT AS gap_days
FROM days this
ASOF JOIN days following
  ON following.store_id = this.store_id
 AND following.item_id = this.item_id
 AND following.day > this.day
WHERE following.day - this.day > 3
