-- Receipts excluded as pre-opening, flagged as if that rule did not exist.
WITH affected AS (
    SELECT transaction_id, store_id, transaction_date, total_amount,
           EXISTS (FROM ${conflicted_assignments}
                   WHERE store_id = receipt.store_id
                     AND transaction_date BETWEEN start_date AND end_date) AS in_conflict
    FROM ${flag_exclusions} receipt
    WHERE exclusion_reason = 'PRE_OPENING'
)
SELECT * EXCLUDE (in_conflict), if(in_conflict, 'AB_CONFLICT', NULL) AS exclusion_reason,
       in_conflict AS is_excluded
FROM affected
