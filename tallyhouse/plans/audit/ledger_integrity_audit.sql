WITH links(table_name, row_id, column_name, id, parent) AS (
    SELECT 'order_lines', order_line_id, 'order_id', order_id, 'sales_orders' FROM order_lines
    UNION ALL SELECT 'order_lines', order_line_id, 'stock_item_id', stock_item_id, 'stock_items' FROM order_lines
    UNION ALL SELECT 'invoice_lines', invoice_line_id, 'invoice_id', invoice_id, 'invoices' FROM invoice_lines
    UNION ALL SELECT 'invoice_lines', invoice_line_id, 'stock_item_id', stock_item_id, 'stock_items' FROM invoice_lines
    UNION ALL SELECT 'sales_orders', order_id, 'customer_id', customer_id, 'customer_accounts' FROM sales_orders
    UNION ALL SELECT 'sales_orders', order_id, 'salesperson_person_id', salesperson_person_id, 'people'
        FROM sales_orders
    UNION ALL SELECT 'invoices', invoice_id, 'order_id', order_id, 'sales_orders' FROM invoices
    UNION ALL SELECT 'invoices', invoice_id, 'customer_id', customer_id, 'customer_accounts' FROM invoices
    UNION ALL SELECT 'invoices', invoice_id, 'salesperson_person_id', salesperson_person_id, 'people' FROM invoices
    UNION ALL SELECT 'invoices', invoice_id, 'packed_by_person_id', packed_by_person_id, 'people' FROM invoices
    UNION ALL SELECT 'purchase_orders', purchase_order_id, 'supplier_id', supplier_id, 'supplier_accounts'
        FROM purchase_orders
    UNION ALL SELECT 'stock_items', stock_item_id, 'supplier_id', supplier_id, 'supplier_accounts' FROM stock_items
    UNION ALL SELECT 'customer_accounts', customer_id, 'bill_to_customer_id', bill_to_customer_id, 'customer_accounts'
        FROM customer_accounts
), parents(parent, id) AS (
    SELECT 'customer_accounts', customer_id FROM customer_accounts
    UNION ALL SELECT 'invoices', invoice_id FROM invoices
    UNION ALL SELECT 'people', person_id FROM people
    UNION ALL SELECT 'sales_orders', order_id FROM sales_orders
    UNION ALL SELECT 'stock_items', stock_item_id FROM stock_items
    UNION ALL SELECT 'supplier_accounts', supplier_id FROM supplier_accounts
), names(table_name, row_id, column_name, name) AS (
    SELECT 'customer_accounts', customer_id, 'customer_name', customer_name FROM customer_accounts
    UNION ALL SELECT 'stock_items', stock_item_id, 'stock_item_name', stock_item_name FROM stock_items
)
SELECT table_name, row_id, column_name, 'foreign_key' AS rule, id AS missing_id
FROM links ANTI JOIN parents USING (parent, id)
WHERE id IS NOT NULL
UNION ALL
SELECT table_name, row_id, column_name, 'unique', NULL
FROM names
QUALIFY count(*) OVER (PARTITION BY table_name, lower(rtrim(name, ' '))) > 1
