-- Each member with the lowest member that it can reach through shared bookings.
WITH RECURSIVE members AS (
    SELECT export_id, row_no, school_id, [target, resource] AS member
    FROM resource_uses
    WHERE resource NOT IN ('TBA', 'Online')
), links AS (
    SELECT DISTINCT a.school_id, a.member, b.member AS neighbour FROM members a JOIN members b USING (export_id, row_no)
), reached (school_id, member, origin) AS (
    SELECT school_id, member, member FROM links GROUP BY school_id, member HAVING min(neighbour) = member
    UNION
    SELECT school_id, neighbour, origin FROM reached JOIN links USING (school_id, member) WHERE origin < neighbour
)
SELECT school_id, member[1] AS target, member[2] AS resource, lowest[1] AS cluster_target,
       lowest[2] AS cluster_resource, count(*) OVER (PARTITION BY school_id, lowest) AS cluster_size
FROM (SELECT school_id, member, min(origin) AS lowest FROM reached GROUP BY ALL)
