WITH ids AS (SELECT DISTINCT Id FROM homes_to_score ORDER BY Id LIMIT 5),
     picked AS (SELECT DISTINCT h.* FROM homes_to_score h JOIN ids USING (Id)),
     t AS (SELECT column_name, column_type, row_number() OVER () AS position
           FROM (DESCRIBE SELECT * FROM homes_to_score)),
     s AS (SELECT Id, column_name, v FROM (SELECT Id, COLUMNS(* EXCLUDE (Id))::VARCHAR FROM picked)
           UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(* EXCLUDE (Id)))))
SELECT s.Id, s.column_name, t.position::INTEGER AS position, TRY_CAST(s.v AS BIGINT) AS value
FROM s JOIN t USING (column_name) WHERE t.column_type = 'INTEGER'
