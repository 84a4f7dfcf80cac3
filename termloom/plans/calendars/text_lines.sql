-- The clean lines of two kinds of text: pages 2 and 3 of each document, and each school's own choice of pages.
WITH texts AS (
    SELECT 'document' AS kind, doc_id AS text_id, string_agg(page_text, '' ORDER BY page_no) AS doc_text
    FROM (SELECT DISTINCT * FROM calendar_pages WHERE page_no IN (2, 3))
    GROUP BY doc_id
    UNION ALL
    SELECT 'school', school_id, doc_text FROM calendar_page_selection
), pieces AS (
    SELECT kind, text_id,
           CAST(generate_subscripts(string_split(doc_text, chr(10)), 1) AS INT) AS line_no,
           regexp_replace(unnest(string_split(doc_text, chr(10))), '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')
               AS line_text,
           TRY_CAST(regexp_extract(doc_text, '(?:^|[^\pL\pN_])([0-9]{4})(?:[^\pL\pN_]|$)', 1) AS INT) AS doc_year
    FROM texts
)
SELECT *,
       line_text IN ('January', 'February', 'March', 'April', 'May', 'June', 'July', 'August', 'September',
                     'October', 'November', 'December') AS is_heading,
       last_value(CASE WHEN is_heading THEN line_text END IGNORE NULLS)
           OVER (PARTITION BY kind, text_id ORDER BY line_no) AS month_name
FROM pieces
WHERE line_text <> ''
