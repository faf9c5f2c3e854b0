WITH names AS (
    SELECT lower(rtrim(customer_name, ' ')) AS name_key, count(DISTINCT change_id) AS feed_rows,
           min(change_id) AS first_change_id, max(change_id) AS last_change_id
    FROM customer_feed
    WHERE name_key <> ''
    GROUP BY ALL
), counted AS (
    SELECT *, (SELECT count(*) FROM customer_accounts WHERE lower(rtrim(customer_name, ' ')) = name_key) AS matching
    FROM names
)
SELECT name_key,
       CASE matching WHEN 0 THEN 'repeated_insert' WHEN 1 THEN 'repeated_update' ELSE 'ambiguous_target' END AS problem,
       feed_rows, matching AS matching_customers, first_change_id, last_change_id
FROM counted
WHERE feed_rows > 1 OR matching > 1
