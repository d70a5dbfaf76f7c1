-- Daily GMV of each store under several definitions.
WITH contents AS (
    SELECT transaction_id, count(DISTINCT item_id) AS items, sum(line_amount) AS line_total
    FROM ${valued_lines}
    GROUP BY ALL
), receipts AS (
    SELECT receipt.store_id, receipt.transaction_date, is_excluded,
           coalesce(receipt.total_amount, 0)::DECIMAL(38, 2) AS charged,
           coalesce(line_total, 0) AS line_total,
           coalesce(items, 0) AS items,
           status IS NOT DISTINCT FROM 'RETURNED' AS returned
    FROM pos_transactions receipt
    JOIN ${flag_exclusions} USING (transaction_id)
    LEFT JOIN contents USING (transaction_id)
)
SELECT store_id, transaction_date,
       sum(charged) AS gmv_header,
       sum(line_total) AS gmv_lines,
       sum(charged - line_total) AS header_minus_lines,
       sum(if(returned, charged, 0)) AS returned_amount,
       sum(if(is_excluded AND NOT returned, charged, 0)) AS excluded_amount,
       sum(if(is_excluded OR returned, 0, charged)) AS gmv_net,
       sum(charged * items) AS gmv_fanned_out
FROM receipts
GROUP BY ALL
