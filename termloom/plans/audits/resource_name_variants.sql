-- Names that differ from another only in case or white space.
WITH spellings AS (
    SELECT school_id, target, resource,
           lower(trim(regexp_replace(resource, '[ \t\r\n\xA0]+', ' ', 'g'), ' ')) AS name_key, count(*) AS n_bookings
    FROM cell_entries
    GROUP BY school_id, target, resource
)
SELECT school_id, target, resource, name_key, count(*) OVER same_name AS n_variants, n_bookings,
       first_value(resource) OVER (same_name ORDER BY n_bookings DESC, resource) AS preferred_name
FROM spellings
WINDOW same_name AS (PARTITION BY school_id, target, name_key)
QUALIFY n_variants > 1
