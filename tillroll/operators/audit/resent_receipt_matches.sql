-- Each uploaded record against every receipt and every other record of its store and total.
WITH baskets AS (
    SELECT transaction_id, list(struct_pack(item_id, quantity, unit_price, was_on_promo)) AS lines
    FROM transaction_items
    GROUP BY transaction_id
), everything AS (
    SELECT * REPLACE (list_sort(coalesce(lines, [])) AS lines),
           list_sort(list_distinct([[line.item_id] FOR line IN coalesce(lines, [])])) AS items
    FROM (FROM resent_receipts
          UNION ALL BY NAME
          FROM pos_transactions LEFT JOIN baskets USING (transaction_id))
), pairs AS (
    SELECT a.resend_id, b.resend_id AS other_resend_id, b.transaction_id AS matched_id,
           a.transaction_id <> b.transaction_id AS is_other,
           [a.status IS DISTINCT FROM b.status,
            a.payment_method IS DISTINCT FROM b.payment_method,
            a.loyalty_card IS DISTINCT FROM b.loyalty_card,
            a.lines IS DISTINCT FROM b.lines,
            a.customer_id IS DISTINCT FROM b.customer_id,
            a.transaction_date <> b.transaction_date] AS differs
    FROM everything a JOIN everything b
      ON a.store_id = b.store_id AND a.total_amount IS NOT DISTINCT FROM b.total_amount
     AND a.items IS NOT DISTINCT FROM b.items AND abs(a.transaction_date - b.transaction_date) <= 1
    WHERE a.resend_id IS NOT NULL
), matches AS (
    SELECT *, list_position(differs, true) AS detail
    FROM pairs
    WHERE list_sum(differs::INT[]) <= 1
), known AS (
    SELECT resend_id, matched_id,
           ['status', 'payment_method', 'loyalty_card', 'lines', 'customer_id',
            'transaction_date'][detail] AS differs_in
    FROM matches
    WHERE other_resend_id IS NULL
    QUALIFY row_number() OVER (PARTITION BY resend_id
                               ORDER BY is_other, detail NULLS FIRST, matched_id) = 1
), repeats AS (
    SELECT resend_id, min(other_resend_id) AS earlier_resend_id
    FROM matches
    WHERE other_resend_id < resend_id
      AND resend_id NOT IN (SELECT resend_id FROM known)
      AND other_resend_id NOT IN (SELECT resend_id FROM known)
    GROUP BY resend_id
)
SELECT resend_id, transaction_id, store_id, transaction_date, total_amount,
       coalesce(len(lines), 0) AS line_count,
       CASE WHEN differs_in IS NOT NULL THEN 'REKEYED'
            WHEN matched_id IS NOT NULL THEN 'KNOWN'
            WHEN earlier_resend_id IS NOT NULL THEN 'REPEATED'
            ELSE 'MISSING' END AS verdict,
       matched_id, differs_in, earlier_resend_id
FROM resent_receipts LEFT JOIN known USING (resend_id) LEFT JOIN repeats USING (resend_id)
