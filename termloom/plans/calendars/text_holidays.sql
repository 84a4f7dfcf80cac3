-- Every number on every named holiday line, as a date.
WITH named AS (
    SELECT *, regexp_extract(line_text, '\(([^)]*)\)', 1) AS description,
           regexp_extract_all(line_text, '[0-9]+') AS runs,
           line_no = max(line_no) OVER (PARTITION BY kind, text_id, description) AS is_last
    FROM text_lines
    WHERE contains(line_text, 'General holiday') AND line_text LIKE '%(%)%'
), mentions AS (
    SELECT *, unnest(runs) AS day_text, CAST(generate_subscripts(runs, 1) AS INT) AS day_no FROM named
)
SELECT kind, text_id, line_no, day_no, description, day_text,
       CASE WHEN length(day_text) <= 2 AND doc_year > 0
            THEN CAST(try_strptime(printf('%s %s %04d', day_text, month_name, doc_year), '%d %B %Y') AS DATE)
       END AS holiday_date,
       is_last AND day_no = 1 AND holiday_date IS NOT NULL AS is_used
FROM mentions
