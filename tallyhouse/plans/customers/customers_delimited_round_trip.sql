SELECT customer_id, nullif(customer_name, '') AS customer_name
FROM customer_accounts
WHERE NOT regexp_matches(customer_accounts.customer_name, '[\r\n]')
