-- Every pair of overlapping uses of a resource that is not one shared lesson.
SELECT a.export_id, a.row_no, target, school_id, resource, class_date, a.start_min, a.end_min, count(*) AS n_clashes
FROM resource_uses a JOIN resource_uses b USING (school_id, target, resource, class_date)
WHERE a.start_min < a.end_min AND b.start_min < b.end_min
  AND a.start_min < b.end_min AND b.start_min < a.end_min
  AND NOT (a.subject = b.subject AND a.venue IS NOT DISTINCT FROM b.venue
           AND a.start_min = b.start_min AND a.end_min = b.end_min)
GROUP BY ALL
