-- The mean is taken in whole millionths, so that it is cut rather than rounded.
WITH amounts AS (
    SELECT customer_id, quantity * CAST(unit_price AS DECIMAL(28,2)) AS amount
    FROM customer_accounts LEFT JOIN sales_orders USING (customer_id) LEFT JOIN order_lines USING (order_id)
)
SELECT customer_id,
       CAST(CAST(sum(amount) * 1000000 AS HUGEINT) // count(amount) AS DECIMAL(38,0)) * 0.000001 AS mean_line_amount
FROM amounts
GROUP BY ALL
