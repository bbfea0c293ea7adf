WITH s AS (SELECT column_name, v FROM (SELECT COLUMNS(*)::VARCHAR FROM home_sales)
           UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))),
     t AS (SELECT column_name, column_type FROM (DESCRIBE SELECT * FROM home_sales))
SELECT column_name,
       CASE column_type WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int'
            WHEN 'DOUBLE' THEN 'double' WHEN 'VARCHAR' THEN 'string' END AS data_type,
       count(*) AS rows,
       count(*) FILTER (WHERE v IS NULL) AS nulls,
       count(*) FILTER (WHERE column_type = 'DOUBLE' AND v = 'nan') AS nans,
       count(*) FILTER (WHERE column_type = 'VARCHAR' AND v = '') AS empty,
       count(*) FILTER (WHERE column_type = 'VARCHAR' AND contains(v, 'NA')) AS na_token,
       count(*) FILTER (WHERE column_type = 'VARCHAR' AND contains(v, 'None')) AS none_token,
       count(*) FILTER (WHERE column_type = 'VARCHAR' AND contains(v, 'NULL')) AS null_token,
       count(DISTINCT v) AS distinct_values
FROM s JOIN t USING (column_name)
GROUP BY column_name, column_type
