SELECT placed.order_id, invoice_id, placed.customer_id, order_date, invoice_date - order_date AS days_to_invoice
FROM sales_orders AS placed
LEFT JOIN invoices ON invoices.order_id = placed.order_id AND invoice_date - order_date BETWEEN 0 AND 30
