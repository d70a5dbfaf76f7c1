-- How many rows each audit check objects to, and the action that follows.
SELECT check_name, affected, if(affected = 0, 'NONE', remedy) AS action
FROM (VALUES
    ('completeness', 'CORRECT',
     (SELECT count(*) FROM pos_transactions WHERE coalesce(customer_id, '') = '')),
    ('consistency', 'ALERT',
     (SELECT count(*) FROM ${header_line_mismatches} WHERE issue = 'AMOUNT_DIFFERS')),
    ('uniqueness', 'ALERT',
     (SELECT count(*) - count(DISTINCT transaction_id) FROM pos_transactions)),
    ('validity', 'ALERT_EXCLUDE', (SELECT count(*) FROM pos_transactions WHERE total_amount <= 0)),
    ('store_integrity', 'ALERT_CORRECT',
     (SELECT count(*) FROM pos_transactions ANTI JOIN stores USING (store_id))),
    ('vendor_integrity', 'ALERT_CORRECT',
     (SELECT count(vendor_id) FROM products ANTI JOIN vendor_master USING (vendor_id))),
    ('freshness', 'ALERT', (SELECT count(*) FROM ${sales_day_coverage} WHERE missing_days > 0)),
    ('temporal_integrity', 'ALERT_EXCLUDE',
     (SELECT coalesce(sum(receipts), 0)::BIGINT FROM ${pre_opening_sales})),
    ('ab_test', 'ALERT_EXCLUDE', (SELECT count(*) FROM ${ab_assignment_conflicts}))
) checks(check_name, remedy, affected)
