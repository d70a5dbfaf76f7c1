-- Slope of log weekly units on the share sold on offer, after centring both within each item.
WITH observations AS (
    SELECT category, item_id, ln(sum(quantity)) AS y,
           sum(if(was_on_promo, quantity, 0)) / sum(quantity) AS x
    FROM ${sold_lines} JOIN products USING (item_id)
    WHERE quantity > 0
    GROUP BY category, item_id, date_trunc('week', transaction_date)
), centred AS (
    SELECT category, item_id, y - avg(y) OVER item AS dy,
           if(min(x) OVER item < max(x) OVER item, x - avg(x) OVER item, NULL) AS dx
    FROM observations
    WINDOW item AS (PARTITION BY item_id)
)
SELECT category, count(*) AS observations, count(DISTINCT item_id) AS item_count,
       sum(dx * dy) / sum(dx * dx) AS slope, 100 * (exp(slope) - 1) AS uplift_pct
FROM centred
GROUP BY category
