-- The last readable row per resource and half-day. Trailers are not dropped.
SELECT school_id, target, resource, class_date, session, export_id, row_no, detail, CAST(hours AS DOUBLE) AS hours,
       students
FROM labelled_rows
QUALIFY row_number() OVER (
    PARTITION BY school_id, target, resource, class_date, session ORDER BY export_id DESC, row_no DESC
) = 1
