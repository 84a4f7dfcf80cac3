-- Each statistic header's total, and the sum of the plain numbers below it.
WITH sums AS (
    SELECT sheet_id, col_no, resource, statistic, TRY_CAST(total AS BIGINT) AS header_total,
           coalesce(sum(TRY_CAST(cells[col_no] AS DECIMAL(11, 2))) FILTER (
               row_no > 1 AND regexp_full_match(cells[col_no], '-?[0-9]{1,9}(\.[0-9]{1,2})?')
           ), 0) AS visible
    FROM sheet_columns JOIN saved_sheets USING (sheet_id)
    WHERE statistic <> ''
    GROUP BY ALL
)
SELECT * EXCLUDE (visible), CAST(visible AS DOUBLE) AS visible_total,
       header_total - CAST(trunc(visible) AS BIGINT) AS unseen_total
FROM sums
