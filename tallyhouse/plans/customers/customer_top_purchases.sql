WITH best AS (
    SELECT customer_id, stock_item_id, stock_item_name, item.unit_price AS list_price, invoice_date,
           row_number() OVER (
               PARTITION BY customer_id ORDER BY list_price DESC NULLS LAST, invoice_date DESC, stock_item_id
           ) AS purchase_rank
    FROM invoice_lines JOIN invoices USING (invoice_id) JOIN stock_items AS item USING (stock_item_id)
    QUALIFY purchase_rank <= 2
)
SELECT customer_id, customer_name, purchase_rank, stock_item_id, stock_item_name, list_price, invoice_date
FROM customer_accounts LEFT JOIN best USING (customer_id)
