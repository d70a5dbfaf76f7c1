-- Gaps per store and month, and how many of their days the whole store was dark.
WITH trading AS (SELECT DISTINCT store_id, transaction_date FROM pos_transactions),
judged AS (
    SELECT gap.store_id, item_id, gap_start, gap_days AS empty, count(transaction_date) AS traded
    FROM ${sales_gaps} gap
    LEFT JOIN trading
      ON trading.store_id = gap.store_id
     AND transaction_date > gap_start
     AND transaction_date < gap_end
    GROUP BY ALL
)
SELECT store_id, date_trunc('month', gap_start)::DATE AS month_start,
       count(*) AS gaps,
       sum(empty)::BIGINT AS gap_days,
       sum(empty - traded)::BIGINT AS dark_gap_days,
       count(*) FILTER (traded >= 3) AS confirmed_gaps
FROM judged
GROUP BY ALL
