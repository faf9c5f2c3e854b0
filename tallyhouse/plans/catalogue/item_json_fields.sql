WITH documents AS (
    SELECT *, CASE WHEN json_valid(custom_fields) THEN custom_fields END AS fields FROM stock_items
)
SELECT stock_item_id, stock_item_name,
       CASE WHEN json_type(fields, '$.CountryOfManufacture') NOT IN ('ARRAY', 'OBJECT')
            THEN fields ->> '$.CountryOfManufacture' END AS country_of_manufacture,
       CASE WHEN json_type(fields, '$.Tags[0]') NOT IN ('ARRAY', 'OBJECT') THEN fields ->> '$.Tags[0]' END AS first_tag
FROM documents
