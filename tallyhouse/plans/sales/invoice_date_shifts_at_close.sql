SELECT invoice_id,
       CAST(date_trunc('month', invoice_date) AS DATE) AS month_start,
       last_day(invoice_date) AS month_end,
       month_start - 1 AS previous_month_end,
       CAST(invoice_date + INTERVAL 1 MONTH AS DATE) AS next_month_date,
       posted_at + INTERVAL 1 YEAR AS posted_next_year,
       CASE WHEN payment_days BETWEEN DATE '0001-01-01' - invoice_date AND DATE '9999-12-31' - invoice_date
            THEN invoice_date + payment_days END AS due_date,
       due_date < DATE '2017-01-01' AS is_past_due
FROM invoices LEFT JOIN customer_accounts USING (customer_id)
