WITH shared AS (SELECT column_name FROM (DESCRIBE SELECT * FROM home_sales) WHERE column_type = 'VARCHAR'
                INTERSECT
                SELECT column_name FROM (DESCRIBE SELECT * FROM homes_to_score) WHERE column_type = 'VARCHAR'),
     train AS (SELECT DISTINCT column_name, v FROM (SELECT COLUMNS(*)::VARCHAR FROM home_sales)
               UNPIVOT (v FOR column_name IN (COLUMNS(*)))),
     score AS (SELECT Id, column_name, v FROM (SELECT Id, COLUMNS(* EXCLUDE (Id))::VARCHAR FROM homes_to_score)
               UNPIVOT (v FOR column_name IN (COLUMNS(* EXCLUDE (Id)))))
SELECT s.column_name, s.v AS value, count(DISTINCT s.Id) AS homes
FROM score s JOIN shared USING (column_name)
WHERE NOT EXISTS (SELECT 1 FROM train t WHERE t.column_name = s.column_name AND t.v = s.v)
GROUP BY s.column_name, s.v
