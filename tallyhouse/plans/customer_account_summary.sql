WITH totals AS (
    SELECT invoice_id, sum(quantity * CAST(unit_price AS DECIMAL(28,2))) AS total FROM invoice_lines GROUP BY ALL
), invoiced AS (
    SELECT customer_id, count(*) AS invoices, sum(total) AS amount,
           bool_or(invoice_id = (SELECT invoice_id FROM totals ORDER BY total DESC NULLS LAST, invoice_id LIMIT 1))
               AS has_largest
    FROM invoices JOIN totals USING (invoice_id)
    GROUP BY customer_id
), ordered AS (
    -- The mean is taken in whole millionths, so that it is cut rather than rounded.
    SELECT customer_id, count(DISTINCT lower(rtrim(stock_item_name, ' '))) AS names,
           CAST(sum(quantity * CAST(line.unit_price AS DECIMAL(28,2))) * 1000000 AS HUGEINT) // count(line.unit_price)
               AS millionths
    FROM sales_orders JOIN order_lines AS line USING (order_id) LEFT JOIN stock_items USING (stock_item_id)
    GROUP BY customer_id
), accounts AS (
    SELECT *, range(account_opened_date, DATE '2017-01-01', INTERVAL 1 YEAR) AS years FROM customer_accounts
)
SELECT customer_id, customer_name, coalesce(invoices, 0) AS invoice_count, amount AS invoiced_amount,
       CAST(millionths AS DECIMAL(38,0)) * 0.000001 AS mean_line_amount, coalesce(names, 0) AS item_name_count,
       coalesce(has_largest, false) AS has_largest_invoice,
       coalesce(len(years), 0) AS account_years, CAST(years[-1] AS DATE) AS account_year_start
FROM accounts LEFT JOIN invoiced USING (customer_id) LEFT JOIN ordered USING (customer_id)
