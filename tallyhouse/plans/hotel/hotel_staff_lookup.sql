SELECT DISTINCT record_id, entity_id AS employee_id, last_name, first_name, middle_name, position_id
FROM hotel_records
WHERE entity = 'staff' AND lower(rtrim(last_name, ' ')) = 'velmorin'
