WITH s AS (SELECT column_name, v FROM (SELECT COLUMNS(*)::VARCHAR FROM home_sales)
           UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))),
     t AS (SELECT column_name, column_type FROM (DESCRIBE SELECT * FROM home_sales)),
     tokens AS (SELECT unnest(['None', 'NULL', 'NA']) AS token)
SELECT s.column_name, tokens.token,
       count(*) FILTER (WHERE t.column_type = 'VARCHAR' AND contains(s.v, tokens.token)) AS hits
FROM s JOIN t USING (column_name) CROSS JOIN tokens
GROUP BY s.column_name, tokens.token
