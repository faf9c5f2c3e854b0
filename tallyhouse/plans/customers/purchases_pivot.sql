SELECT CAST(date_trunc('month', invoice_date) AS DATE) AS invoice_month,
       count(*) FILTER (customer_id = 2) AS customer_2,
       count(*) FILTER (customer_id = 3) AS customer_3,
       count(*) FILTER (customer_id = 4) AS customer_4,
       count(*) FILTER (customer_id = 5) AS customer_5,
       count(*) FILTER (customer_id = 6) AS customer_6
FROM invoices JOIN customer_accounts USING (customer_id)
GROUP BY invoice_month
ORDER BY invoice_month
