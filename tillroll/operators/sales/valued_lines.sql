-- Every receipt line with what it is worth.
SELECT *, unit_price::DECIMAL(38, 2) * quantity AS line_amount FROM transaction_items
