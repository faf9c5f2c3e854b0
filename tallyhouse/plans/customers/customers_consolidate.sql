WITH accounts AS (
    SELECT *, if(trim(customer_name, ' ') = '', customer_id,
                 min(customer_id) OVER (PARTITION BY lower(rtrim(customer_name, ' ')))) AS survivor_id
    FROM customer_accounts
), totals AS (
    SELECT survivor_id AS customer_id, count(*) - 1 AS merged_accounts,
           sum((SELECT count(*) FROM sales_orders WHERE customer_id = accounts.customer_id)) AS order_count,
           sum((SELECT count(*) FROM invoices WHERE customer_id = accounts.customer_id)) AS invoice_count
    FROM accounts
    GROUP BY survivor_id
)
SELECT own.customer_id, own.customer_name, coalesce(payer.survivor_id, own.bill_to_customer_id) AS bill_to_customer_id,
       merged_accounts, order_count, invoice_count
FROM accounts AS own
JOIN totals USING (customer_id)
LEFT JOIN accounts AS payer ON payer.customer_id = own.bill_to_customer_id
