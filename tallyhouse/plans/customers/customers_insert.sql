WITH newcomers AS (
    SELECT * EXCLUDE (sent_at)
    FROM customer_feed
    WHERE trim(customer_name, ' ') <> ''
      AND lower(rtrim(customer_name, ' ')) NOT IN (SELECT lower(rtrim(customer_name, ' ')) FROM customer_accounts)
    QUALIFY row_number() OVER (PARTITION BY lower(rtrim(customer_name, ' ')) ORDER BY change_id) = 1
)
SELECT * FROM customer_accounts
UNION ALL BY NAME
SELECT (SELECT coalesce(max(customer_id), 0) FROM customer_accounts) + row_number() OVER (ORDER BY change_id)
           AS customer_id, *
FROM newcomers
