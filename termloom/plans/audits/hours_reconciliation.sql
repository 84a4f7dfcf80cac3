-- Where each resource's listed hours go.
WITH fated AS (
    SELECT *, CASE WHEN NOT wins THEN 'overwritten'
                   WHEN class_date NOT BETWEEN DATE '2023-09-01' AND DATE '2024-11-30' THEN 'off_calendar'
                   WHEN class_date > DATE '2024-02-01' THEN 'after_cutoff'
                   WHEN dayname(class_date) = 'Sunday' OR description IS NOT NULL THEN 'closed'
                   ELSE 'shown' END AS fate
    FROM cell_entries LEFT JOIN school_holidays USING (school_id, class_date)
)
SELECT school_id, target, resource, CAST(sum(hours) AS DOUBLE) AS listed_hours,
       CAST(sum(if(fate = 'overwritten', hours, 0)) AS DOUBLE) AS overwritten_hours,
       CAST(sum(if(fate = 'off_calendar', hours, 0)) AS DOUBLE) AS off_calendar_hours,
       CAST(sum(if(fate = 'after_cutoff', hours, 0)) AS DOUBLE) AS after_cutoff_hours,
       CAST(sum(if(fate = 'closed', hours, 0)) AS DOUBLE) AS closed_hours,
       CAST(sum(if(fate = 'shown', hours, 0)) AS DOUBLE) AS shown_hours
FROM fated
GROUP BY ALL
