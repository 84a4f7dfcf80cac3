-- The text of the pages that each school chose, in its order.
WITH stored AS (
    SELECT DISTINCT doc_id, page_no, coalesce(page_text, '') AS page_text FROM calendar_pages
), choices AS (
    SELECT school_id, doc_id, coalesce(pdf_pages, all_pages) AS chosen
    FROM schools JOIN (SELECT doc_id, list(page_no ORDER BY page_no) AS all_pages FROM stored GROUP BY 1) USING (doc_id)
), picks AS (
    SELECT school_id, unnest(chosen) AS page_no, generate_subscripts(chosen, 1) AS pick_no FROM choices
), joined AS (
    SELECT school_id, doc_id, CAST(count(page_text) AS INT) AS n_pages,
           coalesce(string_agg(page_text, '' ORDER BY pick_no), '') AS doc_text
    FROM choices LEFT JOIN picks USING (school_id) LEFT JOIN stored USING (doc_id, page_no)
    GROUP BY ALL
)
SELECT *, TRY_CAST(regexp_extract(doc_text, '(?:^|[^\pL\pN_])([0-9]{4})(?:[^\pL\pN_]|$)', 1) AS INT) AS doc_year
FROM joined
