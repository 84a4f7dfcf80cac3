-- Holidays moved on by a year for each time that the month headings above them start over.
WITH headings AS (
    SELECT text_id AS doc_id, line_no, month(try_strptime(line_text, '%B')) AS month_no
    FROM text_lines
    WHERE kind = 'document' AND is_heading
), new_years AS (
    SELECT * FROM headings QUALIFY month_no < lag(month_no) OVER (PARTITION BY doc_id ORDER BY line_no)
), shifted AS (
    SELECT h.doc_id, description, holiday_date AS stated_date, CAST(count(n.line_no) AS INT) AS year_shift
    FROM holiday_table h LEFT JOIN new_years n ON n.doc_id = h.doc_id AND n.line_no < h.line_no
    GROUP BY ALL
)
SELECT *,
       CASE WHEN year(stated_date) + year_shift <= 9999
            THEN TRY_CAST(printf('%04d', year(stated_date) + year_shift) || strftime(stated_date, '-%m-%d') AS DATE)
       END AS rolled_date
FROM shifted
