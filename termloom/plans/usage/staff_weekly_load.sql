-- Each teacher's weeks, every one beside all the weeks up to it.
WITH weeks AS (
    SELECT school_id, staff,
           CAST(if(class_date < DATE '2023-09-01', 0, (class_date - DATE '2023-09-01') // 7 + 1) AS INT) AS week_no,
           count(*) AS n_bookings, CAST(sum(minutes) AS BIGINT) AS taught_minutes
    FROM taught_bookings
    WHERE staff IS NOT NULL
    GROUP BY ALL
)
SELECT w.school_id, w.staff, w.week_no, w.n_bookings, w.taught_minutes,
       CAST(sum(e.taught_minutes) AS BIGINT) AS running_minutes,
       CAST(w.taught_minutes - sum(if(e.week_no = w.week_no - 1, e.taught_minutes, 0)) AS BIGINT) AS change_minutes,
       sum(if(e.week_no > w.week_no - 4, e.taught_minutes, 0)) / 4 AS mean_4_weeks
FROM weeks w JOIN weeks e ON e.school_id = w.school_id AND e.staff = w.staff AND e.week_no <= w.week_no
GROUP BY w.school_id, w.staff, w.week_no, w.n_bookings, w.taught_minutes
