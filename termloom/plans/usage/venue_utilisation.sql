-- Each venue's booked share of its open slots.
SELECT school_id, resource AS venue,
       count(*) FILTER (status <> 'holiday') AS open_slots,
       count(*) FILTER (status = 'booking') AS booked_slots,
       count(*) FILTER (status = 'booking' AND session = 'AM') AS booked_am,
       count(*) FILTER (status = 'booking' AND session = 'PM') AS booked_pm,
       booked_slots / nullif(open_slots, 0) AS utilisation,
       CAST(coalesce(sum(CAST(hours AS DECIMAL(8, 2))), 0) AS DOUBLE) AS shown_hours,
       avg(students) AS mean_students, max(students) AS max_students,
       CAST(rank() OVER (PARTITION BY school_id ORDER BY booked_slots DESC) AS INT) AS usage_rank
FROM timetable_build
WHERE target = 'Venue'
GROUP BY school_id, resource
