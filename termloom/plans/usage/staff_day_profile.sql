-- Each teacher's day. A booking opens a new block if it starts after everything before it has ended.
WITH marked AS (
    SELECT *, start_min > max(end_min) OVER (
        PARTITION BY school_id, staff, class_date ORDER BY start_min, export_id, row_no
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS follows_gap
    FROM taught_bookings
    WHERE staff IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (follows_gap) OVER (day ORDER BY start_min) AS block_no,
           count(DISTINCT venue) OVER day AS n_venues
    FROM marked
    WINDOW day AS (PARTITION BY school_id, staff, class_date)
), blocks AS (
    SELECT school_id, staff, class_date, n_venues, block_no, min(start_min) AS opens, max(end_min) AS closes,
           count(*) AS n
    FROM numbered
    GROUP BY ALL
)
SELECT school_id, staff, class_date, min(opens) AS first_start_min, max(closes) AS last_end_min,
       CAST(sum(n) AS BIGINT) AS n_bookings, CAST(count(*) AS INT) AS n_blocks,
       CAST(sum(closes - opens) AS INT) AS busy_minutes, max(closes - opens) AS longest_block_minutes,
       last_end_min - first_start_min - busy_minutes AS idle_minutes, n_venues
FROM blocks
GROUP BY school_id, staff, class_date, n_venues
