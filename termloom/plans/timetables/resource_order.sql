-- Each sheet's resources, numbered by first booking and by name.
WITH firsts AS (
    SELECT *
    FROM cell_entries
    QUALIFY row_number() OVER (
        PARTITION BY school_id, target, resource ORDER BY class_date, session, export_id, row_no
    ) = 1
)
SELECT school_id, target, resource, class_date AS first_date, session AS first_session,
       CAST(row_number() OVER (sheet ORDER BY class_date, session, export_id, row_no) AS INT) AS column_rank,
       CAST(row_number() OVER (sheet ORDER BY resource) AS INT) AS name_rank
FROM firsts
WINDOW sheet AS (PARTITION BY school_id, target)
