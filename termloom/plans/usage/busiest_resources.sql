-- The resources of each sheet that rank in the top five by hours.
SELECT school_id, target, resource, CAST(rank() OVER (sheet ORDER BY exact DESC) AS INT) AS load_rank, exact_hours,
       CAST(median(exact) OVER sheet AS DOUBLE) AS median_hours,
       exact_hours / nullif(CAST(sum(exact) OVER sheet AS DOUBLE), 0) AS hours_share
FROM (SELECT *, CAST(exact_hours AS DECIMAL(18, 3)) AS exact FROM resource_totals)
WINDOW sheet AS (PARTITION BY school_id, target)
QUALIFY load_rank <= 5
