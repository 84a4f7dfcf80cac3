-- The faults in each export.
SELECT export_id, count(*) AS n_rows,
       count(*) FILTER (NOT is_trailer AND class_date IS NULL) AS n_no_date,
       count(*) FILTER (NOT is_trailer AND class_date IS NOT NULL AND NOT is_readable) AS n_bad_time,
       count(*) FILTER (is_valid) AS n_valid,
       bool_or(is_trailer AND is_readable) AS trailer_was_booking,
       count(*) FILTER (is_valid AND staff IS NULL) AS n_no_staff,
       count(*) FILTER (is_valid AND venue IS NULL) AS n_no_venue,
       count(*) FILTER (is_valid AND end_min <= start_min) AS n_not_positive,
       count(*) FILTER (is_valid AND students_text IS NOT NULL AND students IS NULL) AS n_bad_students,
       count(*) FILTER (is_valid AND week_day <> strftime(class_date, '%a')) AS n_wrong_weekday
FROM (SELECT *, is_readable AND NOT is_trailer AS is_valid FROM parsed_rows)
GROUP BY export_id
