SELECT purchase_order_id, delivery_method_name, expected_delivery_date, supplier_name, full_name AS contact_person
FROM purchase_orders JOIN supplier_accounts USING (supplier_id) JOIN people ON person_id = primary_contact_person_id
WHERE is_order_finalized
  AND date_trunc('month', expected_delivery_date) = DATE '2013-01-01'
  AND lower(rtrim(delivery_method_name, ' ')) IN ('air freight', 'refrigerated air freight')
