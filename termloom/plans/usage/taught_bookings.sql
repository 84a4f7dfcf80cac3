-- The bookings in force that take time.
SELECT *, CAST(end_min - start_min AS BIGINT) AS minutes FROM current_bookings WHERE end_min > start_min
