SELECT customer_id, customer_name, min(item.stock_item_name) AS stock_item_name
FROM order_lines
JOIN sales_orders USING (order_id)
JOIN customer_accounts USING (customer_id)
JOIN stock_items AS item USING (stock_item_id)
GROUP BY customer_id, customer_name, lower(rtrim(item.stock_item_name, ' '))
ORDER BY ALL
