WITH totals AS (
    SELECT invoice_id, sum(quantity * CAST(unit_price AS DECIMAL(28,2))) AS invoice_total
    FROM invoice_lines
    GROUP BY ALL
), largest AS (
    SELECT * FROM totals ORDER BY invoice_total DESC NULLS LAST, invoice_id LIMIT 1
)
SELECT any_value(customer_id) AS customer_id, any_value(invoice_id) AS invoice_id,
       any_value(invoice_total) AS invoice_total
FROM largest LEFT JOIN invoices USING (invoice_id)
