-- The filled cells of every wide sheet. Each block is a few adjacent cells of one row.
WITH placed AS (
    SELECT *, 5 + (column_rank - 1) * if(target = 'Venue', 3, 2) AS first_col
    FROM resource_order JOIN resource_totals USING (school_id, target, resource)
), grid AS (
    SELECT *, 2 + 2 * (class_date - DATE '2023-09-01') + if(session = 'PM', 1, 0) AS row_no
    FROM timetable_build JOIN placed USING (school_id, target, resource)
), blocks AS (
    SELECT school_id, target, 1 AS row_no, 1 AS first_col, ['Date', 'Session', 'Week', 'Day'] AS texts
    FROM placed WHERE column_rank = 1
    UNION ALL
    SELECT school_id, target, 1, first_col, [resource, hours_header, students_header] FROM placed
    UNION ALL
    SELECT school_id, target, row_no, 1, [date_label, session, CAST(week_no AS VARCHAR), day_name]
    FROM grid WHERE column_rank = 1
    UNION ALL
    SELECT school_id, target, row_no, first_col,
           CASE WHEN status = 'holiday' THEN ['PH', 'PH', CASE WHEN target = 'Venue' THEN 'PH' END]
                ELSE [detail, printf('%.2f', hours), CAST(students AS VARCHAR)] END
    FROM grid WHERE status <> 'free'
), spread AS (
    SELECT school_id, target, CAST(row_no AS INT) AS row_no,
           CAST(first_col + generate_subscripts(texts, 1) - 1 AS INT) AS col_no, unnest(texts) AS cell_text
    FROM blocks
)
SELECT * FROM spread WHERE cell_text IS NOT NULL
