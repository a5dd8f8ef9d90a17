-- Every delivered line with its fields, the names in its file's header and its verdict.
WITH parsed AS (
    SELECT *,
           CASE WHEN line_text <> '' AND regexp_full_match(
                         line_text || ',', '(("([^"\r\n]|"")*"|[^",\r\n]*),)+')
                THEN [nullif(if(f LIKE '"%', replace(f[2:-2], '""', '"'), f), '')
                      FOR f IN regexp_extract_all(line_text || ',', '("([^"]|"")*"|[^",]*),', 1)]
           END AS fields
    FROM csv_lines
),
needs (feed, needed) AS (
    VALUES ('train', ['id', 'product_uid', 'product_title', 'search_term', 'relevance']),
           ('test', ['id', 'product_uid', 'product_title', 'search_term']),
           ('attributes', ['product_uid', 'value']),
           ('descriptions', ['product_uid', 'product_description'])
),
headers AS (
    SELECT feed, file_name, line_id AS header_id, line_text AS header, fields AS names,
           coalesce(list_sort([f FOR f IN fields IF list_contains(needed, f)])
                    = list_sort(needed), false) AS header_ok
    FROM parsed LEFT JOIN needs USING (feed)
    QUALIFY line_id = min(line_id) OVER (PARTITION BY feed, file_name)
)
SELECT feed, file_name, header_ok, names, fields,
       CASE WHEN line_id = header_id THEN 'header'
            WHEN NOT header_ok THEN 'bad_header'
            WHEN coalesce(line_text, '') = '' THEN 'blank'
            WHEN line_text = header THEN 'repeated_header'
            WHEN fields IS NULL THEN 'malformed'
            WHEN len(fields) <> len(names) THEN 'wrong_width'
            ELSE 'accepted' END AS verdict
FROM parsed JOIN headers USING (feed, file_name)
