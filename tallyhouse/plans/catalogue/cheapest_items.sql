SELECT stock_item_id, stock_item_name, unit_price FROM stock_items QUALIFY unit_price = min(unit_price) OVER ()
