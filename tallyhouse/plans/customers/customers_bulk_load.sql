WITH lines AS (
    SELECT file_id, line_no, regexp_replace(raw, '\r$', '') AS line, split_part(line, ',', 1) AS id
    FROM (SELECT DISTINCT file_id, content FROM import_files WHERE file_format = 'delimited'),
         unnest(string_split(content, chr(10))) WITH ORDINALITY AS split(raw, line_no)
), checked AS (
    SELECT *, contains(line, ',')
              AND (id = '' OR regexp_full_match(id, '[+-]?[0-9]+') AND TRY_CAST(id AS BIGINT) IS NOT NULL) AS accepted
    FROM lines
    WHERE line <> ''
)
SELECT file_id, line_no, if(accepted, TRY_CAST(id AS BIGINT), NULL) AS customer_id,
       if(accepted, nullif(line[length(id) + 2:], ''), NULL) AS customer_name,
       accepted, if(accepted, NULL, line) AS bad_line
FROM checked
