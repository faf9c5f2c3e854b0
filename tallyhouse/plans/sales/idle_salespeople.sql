SELECT person_id, full_name
FROM people ANTI JOIN invoices ON salesperson_person_id = person_id AND invoice_date = DATE '2015-07-04'
WHERE is_salesperson
