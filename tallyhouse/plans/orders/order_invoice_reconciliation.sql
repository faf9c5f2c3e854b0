WITH picked AS (
    SELECT order_id, stock_item_id, CAST(sum(picked_quantity) AS BIGINT) AS units,
           sum(picked_quantity * CAST(unit_price AS DECIMAL(28,2))) AS amount
    FROM order_lines
    GROUP BY ALL
), invoiced AS (
    SELECT order_id, stock_item_id, CAST(sum(quantity) AS BIGINT) AS units,
           sum(quantity * CAST(unit_price AS DECIMAL(28,2))) AS amount
    FROM invoice_lines JOIN invoices USING (invoice_id)
    GROUP BY ALL
)
SELECT order_id, stock_item_id,
       coalesce(picked.units, 0) AS picked_quantity, coalesce(picked.amount, 0) AS picked_amount,
       coalesce(invoiced.units, 0) AS invoiced_quantity, coalesce(invoiced.amount, 0) AS invoiced_amount
FROM picked FULL JOIN invoiced USING (order_id, stock_item_id)
WHERE order_id IN (SELECT order_id FROM sales_orders WHERE picking_completed_when IS NOT NULL)
  AND (picked_quantity <> invoiced_quantity OR picked_amount <> invoiced_amount)
