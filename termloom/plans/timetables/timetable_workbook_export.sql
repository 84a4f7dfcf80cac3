-- What each saved sheet holds. A full sheet has 16380 resource columns, for either target.
WITH paged AS (
    SELECT *, (col_no - 5) // 16380 + 1 AS sheet_no FROM timetable_wide_sheets WHERE col_no > 4
)
SELECT school_id, if(sheet_no = 1, target, target || ' ' || sheet_no) AS sheet_name, 309 AS n_rows,
       CAST(4 + count(*) FILTER (row_no = 1) AS INT) AS n_columns,
       count(*) FILTER (row_no > 1 AND cell_text = 'PH') AS n_holiday_cells,
       count(*) FILTER (row_no > 1 AND cell_text <> 'PH') AS n_booking_cells,
       CAST(sum(TRY_CAST(regexp_extract(cell_text, ':(-?[0-9]+)\)$', 1) AS BIGINT))
            FILTER (row_no = 1 AND (col_no - 5) % if(target = 'Venue', 3, 2) > 0) AS BIGINT) AS header_sum
FROM paged
GROUP BY school_id, target, sheet_no
