WITH documents AS (
    SELECT *, CASE WHEN json_valid(custom_fields) THEN custom_fields END AS fields FROM stock_items
), elements AS (
    SELECT documents.*, tag_no,
           CASE WHEN json_type(element) NOT IN ('ARRAY', 'OBJECT') THEN element ->> '$' END AS tag_text
    FROM documents, unnest(json_extract(fields, '$.Tags[*]')) WITH ORDINALITY AS tags(element, tag_no)
)
SELECT stock_item_id, tag_no, tag_text AS tag FROM elements
