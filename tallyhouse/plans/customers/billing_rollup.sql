WITH RECURSIVE reaches AS (
    SELECT customer_id AS member, customer_id FROM customer_accounts
    UNION
    SELECT member, bill_to_customer_id FROM reaches JOIN customer_accounts USING (customer_id)
), own AS (
    SELECT customer_id, coalesce(sum(quantity * CAST(unit_price AS DECIMAL(28,2))), 0) AS amount
    FROM customer_accounts LEFT JOIN invoices USING (customer_id) LEFT JOIN invoice_lines USING (invoice_id)
    GROUP BY ALL
)
SELECT account.customer_id, count(*) AS member_count, account.amount AS own_amount, sum(below.amount) AS rolled_amount
FROM own AS account JOIN reaches USING (customer_id) JOIN own AS below ON below.customer_id = member
GROUP BY ALL
