WITH calendar AS (
    SELECT CAST(month AS DATE) AS month
    FROM (SELECT date_trunc('month', min(invoice_date)) AS first, max(invoice_date) AS last FROM invoices),
         unnest(generate_series(first, last, INTERVAL 1 MONTH)) AS months(month)
    WHERE month = first OR month < last
), totals AS (
    SELECT date_trunc('month', invoice_date) AS month, sum(quantity * CAST(unit_price AS DECIMAL(28,2))) AS total
    FROM invoice_lines JOIN invoices USING (invoice_id)
    GROUP BY ALL
)
SELECT year(month) AS sales_year, month(month) AS sales_month, coalesce(total, 0) AS total_amount
FROM calendar LEFT JOIN totals USING (month)
WHERE total > 4600000 OR total IS NULL
