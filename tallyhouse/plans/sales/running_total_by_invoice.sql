WITH totals AS (
    SELECT invoice_id, sum(quantity * CAST(unit_price AS DECIMAL(28,2))) AS invoice_total
    FROM invoice_lines
    GROUP BY ALL
)
SELECT invoice_id, customer_name, invoice_date, invoice_total,
       sum(invoice_total) OVER (ORDER BY last_day(invoice_date)) AS running_total
FROM invoices JOIN totals USING (invoice_id) LEFT JOIN customer_accounts USING (customer_id)
WHERE invoice_date >= DATE '2015-01-01'
ORDER BY invoice_date, invoice_id
