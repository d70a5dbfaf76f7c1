-- Weekly share of receipts with a card, for the chain, each format and each store.
WITH weeks AS (
    SELECT date_trunc('week', transaction_date)::DATE AS period_start, scope,
           CASE scope WHEN 'format' THEN format WHEN 'store' THEN store_id END AS scope_id,
           count(*) AS receipts, count(*) FILTER (loyalty_card) AS card_receipts
    FROM pos_transactions LEFT JOIN stores USING (store_id),
         (VALUES ('chain'), ('format'), ('store')) scopes(scope)
    WHERE scope <> 'format' OR format IS NOT NULL
    GROUP BY ALL
), goals(scope, scope_id, goal) AS (
    VALUES ('chain', NULL, 45), ('format', 'HIPERMERCADO', 55), ('format', 'EXPRESS', 30)
)
SELECT weeks.*, 100 * card_receipts / receipts AS kpi_value,
       CASE kpi_value >= goal WHEN true THEN 'MET' WHEN false THEN 'MISSED' END AS target_status,
       weeks.scope = 'store' AND kpi_value IN (0, 100) AS data_alert
FROM weeks
LEFT JOIN goals ON goals.scope = weeks.scope AND goals.scope_id IS NOT DISTINCT FROM weeks.scope_id
