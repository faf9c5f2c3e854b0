-- New customers are numbered in order of their name.
WITH customers AS (
    SELECT *, lower(rtrim(customer_name, ' ')) AS name_key FROM customer_accounts
), winners AS (
    SELECT *, lower(rtrim(customer_name, ' ')) AS name_key
    FROM customer_feed
    WHERE name_key <> ''
    QUALIFY row_number() OVER (PARTITION BY name_key ORDER BY sent_at DESC, change_id DESC) = 1
), written AS (
    SELECT change_id, old.customer_id AS previous_id, name_key,
           coalesce(
               old.customer_id,
               (SELECT coalesce(max(customer_id), 0) FROM customers)
                   + count(*) FILTER (old.customer_id IS NULL) OVER (ORDER BY name_key)
           ) AS customer_id,
           coalesce(old.customer_name, winners.customer_name) AS customer_name,
           winners.* EXCLUDE (change_id, sent_at, customer_name, name_key)
    FROM winners LEFT JOIN customers AS old USING (name_key)
)
SELECT * EXCLUDE (change_id, name_key) FROM written
UNION ALL BY NAME
SELECT customer_id AS previous_id, * EXCLUDE (name_key) FROM customers ANTI JOIN winners USING (name_key)
