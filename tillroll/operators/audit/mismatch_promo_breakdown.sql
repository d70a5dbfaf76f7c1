-- Totals below, at and above their lines, in baskets with and without an offer.
WITH compared AS (
    SELECT bool_or(was_on_promo IS TRUE) AS has_promo, total_amount - sum(line_amount) AS excess
    FROM pos_transactions JOIN ${valued_lines} USING (transaction_id)
    GROUP BY transaction_id, total_amount
), cells AS (
    SELECT has_promo, ['HEADER_LOWER', 'EQUAL', 'HEADER_HIGHER'][sign(excess) + 2] AS direction,
           count(*) AS receipts, sum(excess) AS difference
    FROM compared
    WHERE excess IS NOT NULL
    GROUP BY ALL
)
SELECT *, 100 * receipts / sum(receipts) OVER (PARTITION BY has_promo) AS share_pct FROM cells
