SELECT salesperson_person_id, invoice_id, customer_id, invoice_date,
       count(*) OVER (PARTITION BY salesperson_person_id) AS invoice_count
FROM invoices
WHERE salesperson_person_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY salesperson_person_id ORDER BY invoice_date DESC, invoice_id DESC) = 1
