-- The problems in each school's settings.
WITH facts AS (
    SELECT *, len(list_intersect(
        coalesce([entry.heading FOR entry IN targets], []), ['Staff', 'Venue', 'Gp', 'Module', 'Subject', 'Task']
    )) AS n_usable
    FROM schools
    LEFT JOIN (
        SELECT school_id, min(class_date) AS first_day, max(class_date) AS last_day FROM academic_calendar GROUP BY ALL
    ) USING (school_id)
)
SELECT school_id, 'no_calendar' AS problem, true AS is_fatal FROM facts WHERE first_day IS NULL
UNION ALL
SELECT school_id, 'cutoff_before_start', true FROM facts WHERE cutoff_date < first_day
UNION ALL
SELECT school_id, 'no_usable_target', true FROM facts WHERE n_usable = 0
UNION ALL
SELECT school_id, 'ignored_target', false FROM facts WHERE n_usable < len(targets)
UNION ALL
SELECT DISTINCT school_id, 'unknown_weekend_day', false
FROM (SELECT school_id, unnest(weekends) AS day_name FROM schools)
WHERE day_name NOT IN ('Mon', 'Tue', 'Wed', 'Thu', 'Fri', 'Sat', 'Sun')
UNION ALL
SELECT school_id, 'unknown_student_column', false
FROM facts
WHERE student_column <> '' AND trim(student_column, '()') <> 'Students'
UNION ALL
SELECT school_id, 'cutoff_after_end', false FROM facts WHERE cutoff_date > last_day
UNION ALL
SELECT school_id, 'no_calendar_document', false FROM schools ANTI JOIN calendar_pages USING (doc_id)
UNION ALL
SELECT school_id, 'no_calendar_page_chosen', false FROM schools WHERE list_count(pdf_pages) = 0
UNION ALL
SELECT DISTINCT school_id, 'absent_calendar_page', false
FROM (SELECT school_id, doc_id, unnest(pdf_pages) AS page_no FROM schools SEMI JOIN calendar_pages USING (doc_id))
ANTI JOIN calendar_pages USING (doc_id, page_no)
WHERE page_no IS NOT NULL
UNION ALL
SELECT DISTINCT school_id, 'unknown_placeholder', false
FROM (
    SELECT school_id, unnest(regexp_extract_all(entry.label_format, '\[([^\[\]]+)\]', 1)) AS placeholder
    FROM (
        SELECT school_id, arg_min(entry, entry_no) AS entry
        FROM (SELECT school_id, unnest(targets) AS entry, generate_subscripts(targets, 1) AS entry_no FROM schools)
        WHERE entry.heading IN ('Staff', 'Venue', 'Gp', 'Module', 'Subject', 'Task')
        GROUP BY school_id, entry.heading
    )
)
WHERE placeholder NOT IN (
    'Subject', 'Start', 'End', 'Task', 'Date', 'Weekday', 'Module', 'Gp', 'Venue', 'Staff', 'Students'
)
