WITH dearest AS (
    SELECT stock_item_id FROM stock_items QUALIFY rank() OVER (ORDER BY unit_price DESC NULLS LAST) <= 3
)
SELECT invoice_line_id, delivery_city_id AS city_id, delivery_city_name AS city_name, full_name AS packed_by,
       stock_item_id
FROM invoice_lines
JOIN dearest USING (stock_item_id)
JOIN invoices USING (invoice_id)
JOIN customer_accounts USING (customer_id)
JOIN people ON person_id = packed_by_person_id
WHERE delivery_city_id IS NOT NULL
