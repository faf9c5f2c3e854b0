WITH labelled AS (
    SELECT date_trunc('month', expected_delivery_date) AS month, lower(rtrim(delivery_method_name, ' ')) AS label
    FROM purchase_orders
), months AS (
    SELECT DISTINCT month FROM labelled WHERE month IS NOT NULL
), labels AS (
    SELECT label, row_number() OVER (ORDER BY label) AS column_no FROM labelled WHERE label <> '' GROUP BY label
)
SELECT strftime(month, '%d.%m.%Y') AS due_month, column_no, label AS column_label,
       (SELECT count(*) FROM labelled WHERE labelled.month = months.month AND labelled.label = labels.label)
           AS order_count
FROM months, labels
