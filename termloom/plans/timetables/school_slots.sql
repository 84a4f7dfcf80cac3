-- The 308 slots of the default timetable for every school that has bookings, with closed ones marked.
WITH numbered AS (
    SELECT school_id, CAST(unnest(range(308)) AS INT) AS slot FROM (SELECT DISTINCT school_id FROM bookings)
), dated AS (
    SELECT *, DATE '2023-09-01' + slot // 2 AS class_date, ['AM', 'PM'][slot % 2 + 1] AS session FROM numbered
)
SELECT school_id, slot, class_date, session, strftime(class_date, '%d-%b-%Y') AS date_label,
       slot // 14 + 1 AS week_no, strftime(class_date, '%a') AS day_name,
       day_name = 'Sun' OR description IS NOT NULL AS is_closed
FROM dated LEFT JOIN school_holidays USING (school_id, class_date)
