-- Exports per school and week from Friday, which is three days before the Monday that date_trunc finds.
WITH delayed AS (
    SELECT *, CAST(date_trunc('week', exported_at + INTERVAL 3 DAY) AS DATE) - 3 AS week_start,
           (epoch_us(received_at) - epoch_us(exported_at)) // 1000000 AS delay
    FROM booking_exports
    WHERE exported_at IS NOT NULL
)
SELECT school_id, week_start, count(*) AS n_exports, count(*) FILTER (delay > 86400) AS n_late,
       max(delay) AS max_delay_seconds, max(export_id) AS newest_export_id
FROM delayed
GROUP BY ALL
