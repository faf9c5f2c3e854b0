SELECT order_id, order_date, customer_name, full_name AS salesperson_name
FROM sales_orders JOIN customer_accounts USING (customer_id) JOIN people ON person_id = salesperson_person_id
ORDER BY order_date DESC, order_id DESC
LIMIT 10
