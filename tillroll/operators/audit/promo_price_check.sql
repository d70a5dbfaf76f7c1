-- Lines on offer, valued at their own price and at the item's regular price of that month.
WITH priced AS (
    SELECT *, date_trunc('month', transaction_date) AS month_start
    FROM ${sold_lines}
    WHERE quantity > 0 AND unit_price > 0
), regular AS (
    SELECT item_id, month_start, sum(line_amount)::DOUBLE / sum(quantity) AS regular_price
    FROM priced
    WHERE NOT was_on_promo
    GROUP BY ALL
)
SELECT category,
       sum(quantity)::BIGINT AS offer_units,
       sum(line_amount) AS offer_gmv,
       sum(quantity * regular_price) AS regular_gmv,
       100 * (regular_gmv - offer_gmv::DOUBLE) / regular_gmv AS discount_pct
FROM priced JOIN regular USING (item_id, month_start) JOIN products USING (item_id)
WHERE was_on_promo
GROUP BY category
