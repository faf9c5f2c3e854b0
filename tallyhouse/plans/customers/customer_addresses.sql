SELECT customer_id, customer_name, address_kind, address_line
FROM (
    UNPIVOT customer_accounts
    ON delivery_address_line1, delivery_address_line2, postal_address_line1, postal_address_line2
    INTO NAME address_kind VALUE address_line
)
WHERE starts_with(lower(customer_name), 'zorbelquin games')
