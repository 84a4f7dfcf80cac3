-- The runs of exports that give a cell the same label.
WITH per_export AS (
    SELECT school_id, target, resource, class_date, session, export_id, arg_max(detail, row_no) AS detail
    FROM cell_entries
    GROUP BY ALL
), marked AS (
    SELECT *, detail IS DISTINCT FROM lag(detail) OVER (
        PARTITION BY school_id, target, resource, class_date, session ORDER BY export_id
    ) AS is_new
    FROM per_export
), numbered AS (
    SELECT *, CAST(count(*) FILTER (is_new) OVER (
        PARTITION BY school_id, target, resource, class_date, session ORDER BY export_id
    ) AS INT) AS version_no
    FROM marked
)
SELECT school_id, target, resource, class_date, session, version_no, detail, min(export_id) AS from_export_id,
       lead(min(export_id)) OVER (
           PARTITION BY school_id, target, resource, class_date, session ORDER BY version_no
       ) AS to_export_id,
       count(*) AS n_exports
FROM numbered
GROUP BY school_id, target, resource, class_date, session, version_no, detail
