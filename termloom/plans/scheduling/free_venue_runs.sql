-- Free slots belong to one run if the same number of bookings lies before them.
WITH counted AS (
    SELECT *, count(*) FILTER (status = 'booking') OVER (
        PARTITION BY school_id, resource ORDER BY class_date, session
    ) AS bookings_before
    FROM timetable_build
    WHERE target = 'Venue'
)
SELECT school_id, resource AS venue,
       CAST(row_number() OVER (PARTITION BY school_id, resource ORDER BY bookings_before) AS INT) AS run_no,
       min(class_date) AS first_date, first(session ORDER BY class_date, session) AS first_session,
       max(class_date) AS last_date, last(session ORDER BY class_date, session) AS last_session,
       CAST(count(*) AS INT) AS n_slots
FROM counted
WHERE status = 'free'
GROUP BY school_id, resource, bookings_before
