WITH sold AS (
    SELECT stock_item_id, date_trunc('month', invoice_date) AS month, CAST(sum(quantity) AS BIGINT) AS units,
           sum(quantity * CAST(unit_price AS DECIMAL(28,2))) AS amount
    FROM invoice_lines JOIN invoices USING (invoice_id)
    GROUP BY ALL
), months AS (
    SELECT stock_item_id, unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS month
    FROM sold
    GROUP BY stock_item_id
)
SELECT stock_item_id, CAST(month AS DATE) AS invoice_month,
       coalesce(units, 0) AS total_quantity, coalesce(amount, 0) AS total_amount,
       lag(total_quantity) OVER by_month AS previous_quantity, sum(total_amount) OVER by_month AS running_amount
FROM months LEFT JOIN sold USING (stock_item_id, month)
WINDOW by_month AS (PARTITION BY stock_item_id ORDER BY month)
