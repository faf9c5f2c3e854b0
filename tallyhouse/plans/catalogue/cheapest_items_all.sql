SELECT stock_item_id, supplier_id, stock_item_name, unit_price
FROM stock_items AS item
WHERE NOT EXISTS (
    SELECT * FROM stock_items AS rival
    WHERE rival.supplier_id = item.supplier_id AND (item.unit_price <= rival.unit_price) IS NOT TRUE
)
