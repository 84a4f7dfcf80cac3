-- The distinct holiday dates of each school's document.
SELECT school_id, holiday_date AS class_date, min(description) AS description
FROM schools JOIN holiday_table USING (doc_id)
GROUP BY ALL
