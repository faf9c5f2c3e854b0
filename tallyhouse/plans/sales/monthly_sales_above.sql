SELECT year(invoice_date) AS sales_year, month(invoice_date) AS sales_month,
       sum(quantity * CAST(unit_price AS DECIMAL(28,2))) AS total_amount
FROM invoice_lines JOIN invoices USING (invoice_id)
GROUP BY ALL
HAVING total_amount > 4600000
ORDER BY sales_year, sales_month
