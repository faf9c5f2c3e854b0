WITH ranked AS (
    SELECT month(invoice_date) AS sales_month, stock_item_id, CAST(sum(quantity) AS BIGINT) AS total_quantity,
           row_number() OVER (PARTITION BY sales_month ORDER BY total_quantity DESC, stock_item_id) AS item_rank
    FROM invoice_lines JOIN invoices USING (invoice_id)
    WHERE year(invoice_date) = 2016
    GROUP BY sales_month, stock_item_id
)
SELECT sales_month, item_rank, stock_item_id, stock_item_name, total_quantity
FROM ranked JOIN stock_items USING (stock_item_id)
WHERE item_rank <= 2
ORDER BY sales_month, item_rank
