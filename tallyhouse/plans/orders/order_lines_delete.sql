SELECT * FROM order_lines WHERE (picked_quantity = 0 OR unit_price = 0) IS NOT TRUE
