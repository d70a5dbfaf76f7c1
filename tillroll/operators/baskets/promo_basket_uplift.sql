-- Category spend and units per basket, in baskets with and without an item on offer.
WITH sides AS (
    SELECT category,
           transaction_id IN (SELECT transaction_id FROM transaction_items WHERE was_on_promo)
               AS promoted,
           count(DISTINCT transaction_id) AS baskets,
           round(((sum(line_amount) * 1000)::HUGEINT // baskets)::DECIMAL(34, 0) * 0.001, 2)
               AS spend,
           round((sum(quantity) * 1000 // baskets)::DECIMAL(34, 0) * 0.001, 2) AS units
    FROM ${sold_lines} JOIN products USING (item_id)
    GROUP BY 1, 2
), paired AS (
    SELECT category,
           max(sides) FILTER (promoted) AS offer,
           max(sides) FILTER (NOT promoted) AS plain
    FROM sides
    GROUP BY category
)
SELECT category, offer.baskets AS tx_con_promo, plain.baskets AS tx_sin_promo,
       offer.spend::DOUBLE AS ticket_con_promo, plain.spend::DOUBLE AS ticket_sin_promo,
       (offer.spend - plain.spend)::DOUBLE AS uplift_ticket_abs,
       round((((offer.spend - plain.spend) * 1000000)::HUGEINT
              // nullif((plain.spend * 100)::HUGEINT, 0))::DECIMAL(34, 0) * 0.01, 1)::DOUBLE
           AS uplift_ticket_pct,
       offer.units::DOUBLE AS uds_con_promo, plain.units::DOUBLE AS uds_sin_promo,
       (offer.units - plain.units)::DOUBLE AS uplift_uds
FROM paired
