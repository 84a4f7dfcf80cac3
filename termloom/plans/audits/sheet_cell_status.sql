-- Every cell in a resource column of a saved sheet, classified.
WITH sheet_rows AS (
    SELECT *, CAST(try_strptime(cells[1], '%d-%b-%Y') AS DATE) AS parsed FROM saved_sheets WHERE row_no > 1
)
SELECT sheet_id, row_no, col_no, school_id, sheet_name, header AS resource,
       CASE WHEN year(parsed) > 0 AND strftime(parsed, '%d-%b-%Y') = cells[1] THEN parsed END AS class_date,
       cells[2] AS session, cells[col_no] AS cell_text,
       CASE WHEN cell_text IS NULL THEN 'free' WHEN cell_text = 'PH' THEN 'holiday'
            WHEN cell_text = 'L' THEN 'leave' ELSE 'booking' END AS status
FROM sheet_rows JOIN sheet_columns USING (sheet_id)
WHERE statistic = ''
