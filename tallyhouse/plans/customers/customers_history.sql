WITH customers AS (
    SELECT customer_id, lower(rtrim(customer_name, ' ')) AS name_key, customer_name,
           struct_pack(*COLUMNS(* EXCLUDE (customer_id, customer_name))) AS details
    FROM customer_accounts
), messages AS (
    SELECT DISTINCT change_id, sent_at, lower(rtrim(customer_name, ' ')) AS name_key, customer_name,
           struct_pack(*COLUMNS(* EXCLUDE (change_id, sent_at, customer_name))) AS details
    FROM customer_feed
    WHERE name_key <> ''
), events AS (
    SELECT * FROM customers
    UNION ALL BY NAME
    SELECT customer_id, messages.* FROM messages LEFT JOIN customers USING (name_key)
), versions AS (
    SELECT * FROM events
    QUALIFY details IS DISTINCT FROM
        lag(details) OVER (PARTITION BY customer_id, name_key ORDER BY sent_at NULLS FIRST, change_id)
)
SELECT customer_id, change_id, row_number() OVER history AS version_no,
       sent_at AS valid_from, lead(sent_at) OVER history AS valid_to,
       first_value(customer_name) OVER history AS customer_name, details.*
FROM versions
WINDOW history AS (PARTITION BY customer_id, name_key ORDER BY sent_at NULLS FIRST, change_id)
