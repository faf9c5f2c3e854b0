SELECT year(invoice_date) AS sales_year, month(invoice_date) AS sales_month, stock_item_id, stock_item_name,
       sum(quantity * CAST(line.unit_price AS DECIMAL(28,2))) AS total_amount,
       min(invoice_date) AS first_sale_date, CAST(sum(quantity) AS BIGINT) AS total_quantity
FROM invoice_lines AS line JOIN invoices USING (invoice_id) JOIN stock_items USING (stock_item_id)
GROUP BY ALL
HAVING total_quantity < 50
