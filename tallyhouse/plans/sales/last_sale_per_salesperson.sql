WITH totals AS (
    SELECT invoice_id, sum(quantity * CAST(unit_price AS DECIMAL(28,2))) AS invoice_total
    FROM invoice_lines
    GROUP BY ALL
), last_sales AS (
    SELECT * FROM invoices
    QUALIFY row_number() OVER (PARTITION BY salesperson_person_id ORDER BY invoice_date DESC, invoice_id DESC) = 1
)
SELECT salesperson_person_id, full_name AS salesperson_name, invoice_id, customer_id, customer_name, invoice_date,
       invoice_total
FROM last_sales
JOIN totals USING (invoice_id)
JOIN customer_accounts USING (customer_id)
JOIN people ON person_id = salesperson_person_id
ORDER BY salesperson_person_id
