SELECT supplier_id, supplier_name FROM supplier_accounts ANTI JOIN purchase_orders USING (supplier_id)
