-- The mean is taken in whole millionths, so that it is cut rather than rounded.
SELECT year(invoice_date) AS sales_year, month(invoice_date) AS sales_month,
       CAST(CAST(sum(unit_price) * 1000000 AS HUGEINT) // count(unit_price) AS DECIMAL(38,0)) * 0.000001
           AS avg_unit_price,
       sum(quantity * CAST(unit_price AS DECIMAL(28,2))) AS total_amount
FROM invoice_lines JOIN invoices USING (invoice_id)
GROUP BY ALL
ORDER BY sales_year, sales_month
