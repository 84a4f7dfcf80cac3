-- Weekly series. Dates in one unbroken run share their date less seven days per earlier meeting.
WITH members AS (
    SELECT {'school_id': school_id, 'subject': subject, 'task': task, 'module_code': module_code, 'gp': gp,
            'day_name': strftime(class_date, '%a'), 'start_min': start_min, 'end_min': end_min} AS series,
           class_date, venue, staff
    FROM current_bookings
), meetings AS (
    SELECT *, class_date - 7 * CAST(row_number() OVER (PARTITION BY series ORDER BY class_date) AS INT) AS run
    FROM (SELECT DISTINCT series, class_date FROM members)
), runs AS (
    SELECT series, run, count(*) AS n, min(class_date) AS opens, max(class_date) AS closes FROM meetings GROUP BY ALL
), spans AS (
    SELECT series, CAST(sum(n) AS INT) AS n_meetings, min(opens) AS first_date, max(closes) AS last_date,
           CAST((last_date - first_date) // 7 + 1 - n_meetings AS INT) AS n_skipped, CAST(max(n) AS INT) AS longest_run
    FROM runs
    GROUP BY series
), venues AS (
    SELECT series, venue AS usual_venue FROM members WHERE venue IS NOT NULL GROUP BY series, venue
    QUALIFY row_number() OVER (PARTITION BY series ORDER BY count(DISTINCT class_date) DESC, venue) = 1
), teachers AS (
    SELECT series, staff AS usual_staff FROM members WHERE staff IS NOT NULL GROUP BY series, staff
    QUALIFY row_number() OVER (PARTITION BY series ORDER BY count(DISTINCT class_date) DESC, staff) = 1
)
SELECT unnest(series), * EXCLUDE (series)
FROM spans LEFT JOIN venues USING (series) LEFT JOIN teachers USING (series)
