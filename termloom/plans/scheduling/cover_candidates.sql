-- The three most experienced candidates of each vacancy.
SELECT school_id, staff, class_date, session,
       CAST(row_number() OVER (
           PARTITION BY school_id, staff, class_date, session ORDER BY days_taught DESC, candidate
       ) AS INT) AS candidate_rank,
       subject, candidate, days_taught
FROM vacancy_candidates
QUALIFY candidate_rank <= 3
