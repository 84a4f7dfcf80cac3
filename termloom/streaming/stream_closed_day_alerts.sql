-- The distinct classes on a Sunday or a holiday.
SELECT DISTINCT school_id, class_date, start_min, coalesce(subject, '') AS subject, coalesce(gp, '') AS gp,
       if(description IS NULL, 'weekend', 'holiday') AS reason, description
FROM parsed_rows LEFT JOIN school_holidays USING (school_id, class_date)
WHERE is_readable AND (dayname(class_date) = 'Sunday' OR description IS NOT NULL)
