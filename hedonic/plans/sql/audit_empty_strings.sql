WITH s AS (SELECT column_name, v FROM (SELECT COLUMNS(*)::VARCHAR FROM home_sales)
           UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))),
     h AS (SELECT column_name, v FROM (SELECT COLUMNS(*)::VARCHAR FROM homes_to_score)
           UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*))))
SELECT 'home_sales' AS table_name, column_name, count(*) FILTER (WHERE v = '') AS empty FROM s GROUP BY column_name
UNION ALL
SELECT 'homes_to_score', column_name, count(*) FILTER (WHERE v = '') FROM h GROUP BY column_name
