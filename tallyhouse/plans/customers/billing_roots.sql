WITH RECURSIVE rooted AS (
    SELECT customer_id, customer_id AS root_id, 0 AS depth
    FROM customer_accounts
    WHERE bill_to_customer_id IS NULL OR bill_to_customer_id = customer_id
       OR bill_to_customer_id NOT IN (SELECT customer_id FROM customer_accounts)
    UNION ALL
    SELECT child.customer_id, root_id, depth + 1
    FROM rooted JOIN customer_accounts AS child ON bill_to_customer_id = rooted.customer_id
    WHERE child.customer_id <> bill_to_customer_id
)
SELECT customer_id, root_id, depth, root_id IS NULL AS loops
FROM customer_accounts LEFT JOIN rooted USING (customer_id)
