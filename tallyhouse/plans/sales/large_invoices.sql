WITH totals AS (
    SELECT invoice_id, sum(quantity * CAST(unit_price AS DECIMAL(28,2))) AS invoice_total
    FROM invoice_lines
    GROUP BY ALL
), picked AS (
    SELECT order_id, sum(picked_quantity * CAST(unit_price AS DECIMAL(28,2))) AS picked_total
    FROM order_lines JOIN sales_orders USING (order_id)
    WHERE picking_completed_when IS NOT NULL
    GROUP BY ALL
)
SELECT invoice_id, invoice_date, full_name AS salesperson_name, invoice_total, picked_total
FROM invoices
JOIN totals USING (invoice_id)
LEFT JOIN picked USING (order_id)
LEFT JOIN people ON person_id = salesperson_person_id
WHERE invoice_total > 27000
ORDER BY invoice_total DESC, invoice_id
