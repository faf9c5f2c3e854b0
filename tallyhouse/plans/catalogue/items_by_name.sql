SELECT stock_item_id, stock_item_name FROM stock_items WHERE regexp_matches(lower(stock_item_name), 'urgent|^animal')
