SELECT order_line_id, customer_id, customer_name, phone_number
FROM order_lines
JOIN stock_items USING (stock_item_id)
JOIN sales_orders USING (order_id)
JOIN customer_accounts USING (customer_id)
WHERE lower(rtrim(stock_item_name, ' ')) = 'toffee newts 250g'
