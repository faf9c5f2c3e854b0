SELECT invoice_line_id, invoice_id, customer_id, invoice_date, last_day(invoice_date) AS month_end,
       sum(quantity * CAST(unit_price AS DECIMAL(28,2))) OVER (PARTITION BY invoice_id) AS invoice_total,
       sum(quantity * CAST(unit_price AS DECIMAL(28,2))) OVER (ORDER BY month_end) AS running_total
FROM invoice_lines JOIN invoices USING (invoice_id)
ORDER BY invoice_date, invoice_id, invoice_line_id
