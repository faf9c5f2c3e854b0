SELECT invoice_line_id, invoice_id, invoice_date, CAST(date_trunc('month', invoice_date) AS DATE) AS invoice_month,
       customer_id, customer_name, full_name AS salesperson_name, stock_item_id, stock_item_name,
       quantity, line.unit_price, quantity * CAST(line.unit_price AS DECIMAL(28,2)) AS amount
FROM invoice_lines AS line
JOIN invoices USING (invoice_id)
LEFT JOIN customer_accounts USING (customer_id)
LEFT JOIN stock_items USING (stock_item_id)
LEFT JOIN people ON person_id = salesperson_person_id
