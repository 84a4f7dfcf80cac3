-- Every readable row, trailers included, once for its teacher and once for its venue.
WITH filled AS (
    SELECT * REPLACE (coalesce(subject, '') AS subject), start_text || '-' || end_text AS times,
           concat(module_code, chr(10), task, chr(10), gp) AS about
    FROM parsed_rows
    WHERE is_readable
)
SELECT * REPLACE (CAST(NULL AS INT) AS students), 'Staff' AS target, staff AS resource,
       concat(times, chr(10), venue, chr(10), about, chr(10), subject) AS detail
FROM filled WHERE staff IS NOT NULL
UNION ALL
SELECT *, 'Venue', venue, concat(times, chr(10), about, chr(10), staff, chr(10), subject)
FROM filled WHERE venue IS NOT NULL
