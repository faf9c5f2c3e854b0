WITH dearest AS (
    SELECT customer_id, stock_item_id, unit_price AS top_price, invoice_date AS purchase_date
    FROM invoice_lines JOIN invoices USING (invoice_id)
    WHERE unit_price IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id, stock_item_id ORDER BY unit_price DESC, invoice_date DESC) = 1
)
SELECT customer_id, customer_name,
       row_number() OVER (PARTITION BY customer_id ORDER BY top_price DESC, stock_item_id) AS item_rank,
       stock_item_id, top_price, purchase_date
FROM dearest JOIN customer_accounts USING (customer_id)
QUALIFY item_rank <= 2
