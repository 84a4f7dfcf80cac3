-- Each booked or listed room, with how full its lessons make it.
WITH lessons AS (
    SELECT school_id, venue, minutes, max(students) AS size
    FROM taught_bookings
    WHERE venue NOT IN ('', 'Online')
    GROUP BY school_id, venue, class_date, start_min, minutes, subject
), register AS (
    SELECT * FROM venues QUALIFY venue_id = max(venue_id) OVER (PARTITION BY school_id, venue)
)
SELECT school_id, venue,
       CASE WHEN venue_id IS NULL THEN 'unlisted' WHEN count(minutes) = 0 THEN 'unused' ELSE 'used' END AS listing,
       kind, seats, count(minutes) AS n_lessons, max(size) AS max_students,
       CASE WHEN seats IS NOT NULL THEN count(*) FILTER (size > seats) END AS n_overfull,
       CASE WHEN seats > 0 THEN sum(size * minutes) / sum(minutes) FILTER (size IS NOT NULL) / seats END AS occupancy
FROM lessons FULL JOIN register USING (school_id, venue)
GROUP BY school_id, venue, venue_id, kind, seats
