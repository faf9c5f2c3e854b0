WITH taken AS (
    SELECT invoice_id, customer_id, strftime(invoice_date, '01.%m.%Y') AS invoice_month
    FROM invoices JOIN customer_accounts USING (customer_id)
), grid AS (
    SELECT * FROM (SELECT DISTINCT invoice_month FROM taken), customer_accounts
)
SELECT invoice_month, customer_id, customer_name, count(invoice_id) AS invoice_count
FROM grid LEFT JOIN taken USING (invoice_month, customer_id)
GROUP BY ALL
