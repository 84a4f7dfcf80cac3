-- Each booking in force, once for each of its named teacher, venue and group.
SELECT *
FROM (
    SELECT *, unnest(['Staff', 'Venue', 'Gp']) AS target, unnest([staff, venue, gp]) AS resource
    FROM current_bookings
)
WHERE resource <> ''
