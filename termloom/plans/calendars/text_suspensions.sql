-- The last date of each suspension description.
WITH cut AS (
    SELECT *, replace(split_part(line_text, '(', 1), ' - ', '-') AS head,
           regexp_extract(head, '^([0-9]{1,2})(-[0-9]{1,2}|) ([A-Za-z]{3})', ['first', 'last', 'month']) AS parts,
           regexp_replace(split_part(head, ':', 2), '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS name,
           TRY_CAST(parts['first'] AS INT) AS first_day,
           coalesce(TRY_CAST(substr(parts['last'], 2) AS INT), first_day) AS last_day
    FROM text_lines
    WHERE contains(line_text, 'classes') AND NOT contains(line_text, 'General holiday')
), days AS (
    SELECT *, unnest(generate_series(first_day, last_day)) AS day FROM cut WHERE contains(head, ':')
), dated AS (
    SELECT kind, text_id, line_no,
           CASE WHEN parts['last'] = '' THEN name ELSE name || (day - first_day + 1) END AS description,
           CAST(try_strptime(printf('%d %s %04d', day, parts['month'], doc_year), '%d %b %Y') AS DATE) AS suspended_date
    FROM days
    WHERE doc_year > 0
)
SELECT *
FROM dated
WHERE suspended_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY kind, text_id, description ORDER BY line_no DESC) = 1
