-- The headed columns of each saved sheet past the calendar. The statistic is empty for a resource's own column.
SELECT *, unnest(regexp_extract(header, '(?s)^(.*)\((Hours|Student Number):(-?[0-9]{1,18})\)$',
                                ['resource', 'statistic', 'total']))
FROM (
    SELECT sheet_id, CAST(generate_subscripts(cells, 1) AS INT) AS col_no, unnest(cells) AS header
    FROM saved_sheets
    WHERE row_no = 1
)
WHERE col_no > 4 AND header IS NOT NULL
