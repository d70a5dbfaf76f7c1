-- Grand total and receipts of the header table and of the line table.
SELECT (SELECT coalesce(sum(total_amount), 0) FROM pos_transactions) AS header_total,
       (SELECT coalesce(sum(line_amount), 0) FROM ${valued_lines}) AS line_total,
       (SELECT coalesce(sum(total_amount), 0) FROM pos_transactions)
           - (SELECT coalesce(sum(line_amount), 0) FROM ${valued_lines}) AS difference,
       (SELECT count(DISTINCT transaction_id) FROM pos_transactions) AS header_receipts,
       (SELECT count(DISTINCT transaction_id) FROM transaction_items) AS line_receipts
