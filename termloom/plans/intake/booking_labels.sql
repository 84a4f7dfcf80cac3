-- Each valid booking's label for every target of its school. The format is cut into tokens and filled once.
WITH entries AS (
    SELECT school_id, unnest(targets) AS entry, generate_subscripts(targets, 1) AS entry_no FROM schools
), formats AS (
    SELECT school_id, entry.heading AS target,
           regexp_extract_all(coalesce(entry.label_format, ''), '\[[A-Za-z]+\]|\[|[^\[]+') AS tokens
    FROM entries
    WHERE entry.heading IN ('Staff', 'Venue', 'Gp', 'Module', 'Subject', 'Task')
    QUALIFY row_number() OVER (PARTITION BY school_id, entry.heading ORDER BY entry_no) = 1
), valued AS (
    SELECT export_id, row_no, school_id,
           MAP {'[Subject]': subject, '[Start]': start_text, '[End]': end_text, '[Task]': task,
                '[Date]': CAST(class_date AS VARCHAR), '[Weekday]': week_day, '[Module]': module_code, '[Gp]': gp,
                '[Venue]': venue, '[Staff]': staff, '[Students]': students_text} AS fields
    FROM parsed_rows
    WHERE is_readable AND NOT is_trailer
)
SELECT export_id, row_no, target, school_id, fields['[' || target || ']'] AS resource,
       coalesce(list_aggregate(
           [CASE WHEN map_contains(fields, token) THEN coalesce(fields[token], '') ELSE token END FOR token IN tokens],
           'string_agg', ''), '') AS detail
FROM valued JOIN formats USING (school_id)
WHERE resource IS NOT NULL
