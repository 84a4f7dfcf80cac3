-- Every raw booking row with its typed values beside it. Unreadable values are null.
WITH timed AS (
    SELECT * EXCLUDE (class_date, students),
           CAST(class_date AS DATE) AS class_date,
           students AS students_text,
           CASE WHEN regexp_full_match(students, ' *[0-9]{1,9} *') THEN TRY_CAST(trim(students) AS INT) END AS students,
           CASE WHEN regexp_full_match(start_time, '([01]?[0-9]|2[0-3])(:[0-5][0-9]){1,2}')
                THEN CAST(datediff('minute', TIME '00:00', TRY_CAST(start_time AS TIME)) AS INT) END AS start_min,
           CASE WHEN regexp_full_match(end_time, '([01]?[0-9]|2[0-3])(:[0-5][0-9]){1,2}')
                THEN CAST(datediff('minute', TIME '00:00', TRY_CAST(end_time AS TIME)) AS INT) END AS end_min,
           row_no = max(row_no) OVER (PARTITION BY export_id) AS is_trailer
    FROM bookings
)
SELECT *,
       class_date IS NOT NULL AND start_min IS NOT NULL AND end_min IS NOT NULL AS is_readable,
       CASE WHEN start_min < 720 THEN 'AM' ELSE 'PM' END AS session,
       CAST((end_min - start_min) / 60 AS DECIMAL(8, 2)) AS hours,
       printf('%02d:%02d', start_min // 60, start_min % 60) AS start_text,
       printf('%02d:%02d', end_min // 60, end_min % 60) AS end_text
FROM timed
