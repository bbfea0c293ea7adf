WITH s AS (SELECT column_name, v FROM (SELECT COLUMNS(*)::VARCHAR FROM home_sales)
           UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*))))
SELECT column_name, count(*) AS rows, count(*) FILTER (WHERE v IS NULL) AS nulls,
       count(*) FILTER (WHERE lower(regexp_replace(v, '^\s+|\s+$', '', 'g')) = 'nan') AS nans,
       count(*) FILTER (WHERE v = '') AS empty
FROM s GROUP BY column_name
