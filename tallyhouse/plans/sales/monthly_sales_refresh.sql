WITH sold AS (
    SELECT CAST(date_trunc('month', invoice_date) AS DATE) AS invoice_month,
           quantity * CAST(unit_price AS DECIMAL(28,2)) AS amount, posted_at < TIMESTAMP '2016-07-01' AS early
    FROM invoice_lines JOIN invoices USING (invoice_id)
)
SELECT invoice_month, count(*) AS line_count, sum(amount) AS total_amount,
       count(*) FILTER (early) AS lines_before, sum(amount) FILTER (early) AS amount_before,
       bool_or(NOT early) AS refreshed
FROM sold
GROUP BY ALL
