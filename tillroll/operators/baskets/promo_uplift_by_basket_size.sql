-- The mean receipt total with and without an item on offer, by the receipt's number of lines.
WITH baskets AS (
    SELECT total_amount, count(*) AS line_count, bool_or(was_on_promo IS TRUE) AS promoted
    FROM ${valid_sales} JOIN transaction_items USING (transaction_id)
    GROUP BY transaction_id, total_amount
)
SELECT line_count,
       count(*) FILTER (promoted) AS promo_baskets,
       avg(total_amount) FILTER (promoted) AS promo_ticket,
       count(*) FILTER (NOT promoted) AS plain_baskets,
       avg(total_amount) FILTER (NOT promoted) AS plain_ticket,
       100 * (promo_ticket - plain_ticket) / plain_ticket AS uplift_pct
FROM baskets
GROUP BY line_count
