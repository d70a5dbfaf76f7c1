-- Fed receipts whose latest total differs from the sum of their latest lines.
SELECT transaction_id, header.store_id, header.total_amount,
       count(line.item_id) AS line_count,
       coalesce(sum(line_amount), 0) AS line_total,
       header.total_amount - line_total AS difference
FROM ${fed_headers} header LEFT JOIN ${fed_items} line USING (transaction_id)
GROUP BY 1, 2, 3
HAVING difference <> 0
