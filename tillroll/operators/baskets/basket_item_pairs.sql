-- Pairs of items that share at least five baskets, found by brute force.
WITH contents AS (
    SELECT *, count(*) OVER (PARTITION BY item_id) AS item_baskets FROM ${basket_contents}
)
SELECT a.item_id AS item_a, b.item_id AS item_b,
       count(*) AS baskets,
       count(*) FILTER (a.on_offer OR b.on_offer) AS promo_baskets,
       a.item_baskets AS baskets_a, b.item_baskets AS baskets_b,
       count(*) * (SELECT count(DISTINCT transaction_id) FROM contents)
           / (a.item_baskets * b.item_baskets) AS lift
FROM contents a JOIN contents b USING (transaction_id)
WHERE a.item_id < b.item_id
GROUP BY a.item_id, b.item_id, a.item_baskets, b.item_baskets
HAVING count(*) >= 5
