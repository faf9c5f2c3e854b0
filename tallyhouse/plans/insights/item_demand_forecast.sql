WITH span AS (
    SELECT min(invoice_date) AS first, date_diff('month', min(invoice_date), max(invoice_date)) AS months FROM invoices
), sold AS (
    SELECT stock_item_id, date_diff('month', first, invoice_date) AS x, sum(quantity) AS units
    FROM invoice_lines JOIN invoices USING (invoice_id), span
    WHERE x < months AND months >= 2
    GROUP BY ALL
), series AS (
    SELECT stock_item_id, months, x, coalesce(units, 0) AS y,
           regr_intercept(y, x) OVER item AS intercept, regr_slope(y, x) OVER item AS slope
    FROM (SELECT stock_item_id, months, unnest(range(months)) AS x FROM (SELECT DISTINCT stock_item_id FROM sold), span)
    LEFT JOIN sold USING (stock_item_id, x)
    WINDOW item AS (PARTITION BY stock_item_id)
)
SELECT stock_item_id, intercept, slope, greatest(intercept + slope * months, 0) AS forecast_quantity,
       sqrt(avg(pow(y - intercept - slope * x, 2))) AS rmse
FROM series
GROUP BY ALL
