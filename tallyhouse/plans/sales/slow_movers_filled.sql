WITH calendar AS (
    SELECT CAST(month AS DATE) AS month
    FROM (SELECT date_trunc('month', min(invoice_date)) AS first, max(invoice_date) AS last FROM invoices),
         unnest(generate_series(first, last, INTERVAL 1 MONTH)) AS months(month)
    WHERE month = first OR month < last
), slow AS (
    SELECT date_trunc('month', invoice_date) AS month, stock_item_id, min(invoice_date) AS first_sale_date,
           sum(quantity * CAST(unit_price AS DECIMAL(28,2))) AS amount, CAST(sum(quantity) AS BIGINT) AS units
    FROM invoice_lines JOIN invoices USING (invoice_id)
    GROUP BY ALL
    HAVING units < 50
)
SELECT year(month) AS sales_year, month(month) AS sales_month, stock_item_id,
       coalesce(amount, 0) AS total_amount, first_sale_date, coalesce(units, 0) AS total_quantity
FROM calendar LEFT JOIN slow USING (month)
ORDER BY sales_year, sales_month, stock_item_id
