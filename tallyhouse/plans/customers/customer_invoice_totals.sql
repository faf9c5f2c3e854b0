SELECT customer_id, invoice_id, sum(quantity * CAST(unit_price AS DECIMAL(28,2))) AS invoice_total
FROM invoice_lines JOIN invoices USING (invoice_id) JOIN customer_accounts USING (customer_id)
GROUP BY ALL
