SELECT stock_item_id, stock_item_name, custom_fields FROM stock_items WHERE NOT json_valid(custom_fields)
