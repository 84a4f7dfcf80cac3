-- The headings that each export needs and lacks, in the order needed.
WITH needs AS (
    SELECT export_id, coalesce(headings, []) AS headings,
           CASE WHEN s.school_id IS NULL
                THEN ['Subject', 'Start', 'End', 'Task', 'Date', 'Weekday', 'Module', 'Gp', 'Venue', 'Staff']
                ELSE list_concat(required_columns, [entry.heading FOR entry IN targets]) END AS needed
    FROM booking_exports e LEFT JOIN schools s ON s.school_id = e.school_id
), missing AS (
    SELECT export_id, heading, min(place) AS place
    FROM (SELECT *, unnest(needed) AS heading, generate_subscripts(needed, 1) AS place FROM needs)
    WHERE heading IS NOT NULL AND NOT list_contains(headings, heading)
    GROUP BY export_id, heading
)
SELECT export_id, school_id, CAST(count(heading) AS INT) AS n_missing,
       coalesce(string_agg(heading, ',' ORDER BY place), '') AS missing_headings,
       arg_min(heading, place) AS first_missing, count(heading) = 0 AS is_ok
FROM booking_exports LEFT JOIN missing USING (export_id)
GROUP BY export_id, school_id
