WITH template AS (
    SELECT 1 AS bill_to_customer_id, 3 AS customer_category_id, 1 AS buying_group_id,
           1001 AS primary_contact_person_id, 1002 AS alternate_contact_person_id, 3 AS delivery_method_id,
           19586 AS delivery_city_id, 19586 AS postal_city_id, DATE '2014-03-01' AS account_opened_date,
           0 AS standard_discount_percentage, false AS is_statement_sent, false AS is_on_credit_hold,
           7 AS payment_days, 1 AS last_edited_by
), keyed AS (
    SELECT *, lower(rtrim(customer_name, ' ')) AS name_key FROM customer_accounts
)
SELECT * EXCLUDE (name_key) REPLACE (if(name_key = 'new2', 'New82', customer_name) AS customer_name)
FROM keyed
WHERE name_key NOT IN ('new1', 'new customer 80')
UNION ALL BY NAME
SELECT customer_id, customer_name, template.* FROM keyed, template WHERE name_key = 'new customer 80'
UNION ALL BY NAME
SELECT (SELECT coalesce(max(customer_id), 0) FROM keyed) + place AS customer_id, customer_name, template.*
FROM (VALUES (1, 'New0'), (3, 'New82'), (4, 'New3'), (5, 'New4'), (6, 'New Customer 80')) AS new(place, customer_name),
     template
WHERE place < 6 OR 'new customer 80' NOT IN (SELECT name_key FROM keyed)
