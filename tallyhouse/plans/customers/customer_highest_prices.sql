SELECT customer_id, customer_name, stock_item_id, unit_price,
       dense_rank() OVER (PARTITION BY customer_id ORDER BY unit_price DESC NULLS LAST) AS price_level,
       max(max(invoice_date)) OVER (PARTITION BY customer_id, stock_item_id) AS last_purchase_date
FROM invoice_lines JOIN invoices USING (invoice_id) JOIN customer_accounts USING (customer_id)
GROUP BY customer_id, customer_name, stock_item_id, unit_price
QUALIFY price_level <= 2
ORDER BY customer_id, unit_price NULLS FIRST, stock_item_id
