-- Each sheet's calendar slots and booked slots, side by side.
WITH booked AS (
    SELECT school_id, target, class_date, session, count(*) AS n, sum(hours) AS total
    FROM cell_entries WHERE wins GROUP BY ALL
), slots AS (
    SELECT school_id, target, DATE '2023-09-01' + slot // 2 AS class_date, ['AM', 'PM'][slot % 2 + 1] AS session, slot
    FROM (SELECT *, CAST(unnest(range(914)) AS INT) AS slot FROM (SELECT DISTINCT school_id, target FROM booked))
)
SELECT school_id, target, class_date, session,
       CASE WHEN slot IS NULL THEN 'off_calendar' WHEN n IS NULL THEN 'empty' ELSE 'booked' END AS coverage,
       coalesce(n, 0) AS n_resources, CAST(coalesce(total, 0) AS DOUBLE) AS hours,
       CAST(if(class_date < DATE '2023-09-01', 0, (class_date - DATE '2023-09-01') // 7 + 1) AS INT) AS week_no,
       CASE WHEN slot IS NOT NULL THEN strftime(class_date, '%d-%b-%Y') END AS date_label
FROM slots FULL JOIN booked USING (school_id, target, class_date, session)
