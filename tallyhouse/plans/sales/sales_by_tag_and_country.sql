WITH documents AS (
    SELECT *, CASE WHEN json_valid(custom_fields) THEN custom_fields END AS fields FROM stock_items
), elements AS (
    SELECT documents.*, tag_no,
           CASE WHEN json_type(element) NOT IN ('ARRAY', 'OBJECT') THEN element ->> '$' END AS tag_text
    FROM documents, unnest(json_extract(fields, '$.Tags[*]')) WITH ORDINALITY AS tags(element, tag_no)
), tagged AS (
    SELECT DISTINCT stock_item_id, lower(rtrim(tag_text, ' ')) AS tag,
           CASE WHEN json_type(fields, '$.CountryOfManufacture') NOT IN ('ARRAY', 'OBJECT')
                THEN fields ->> '$.CountryOfManufacture' END AS country
    FROM elements
    WHERE tag_text IS NOT NULL
)
SELECT year(invoice_date) AS sales_year, country, tag, count(*) AS line_count,
       CAST(sum(quantity) AS BIGINT) AS total_quantity,
       sum(quantity * CAST(unit_price AS DECIMAL(28,2))) AS total_amount
FROM invoice_lines JOIN invoices USING (invoice_id) JOIN tagged USING (stock_item_id)
GROUP BY ALL
