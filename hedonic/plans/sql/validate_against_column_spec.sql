WITH expected AS (SELECT 'home_sales' AS table_name, column_name, training_type AS expected_type FROM column_spec
                  UNION ALL
                  SELECT 'homes_to_score', column_name, scoring_type FROM column_spec WHERE scoring_type IS NOT NULL),
     actual AS (SELECT 'home_sales' AS table_name, column_name, column_type FROM (DESCRIBE SELECT * FROM home_sales)
                UNION ALL
                SELECT 'homes_to_score', column_name, column_type FROM (DESCRIBE SELECT * FROM homes_to_score)),
     typed AS (SELECT table_name, column_name,
                      CASE column_type WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int'
                           WHEN 'DOUBLE' THEN 'double' WHEN 'VARCHAR' THEN 'string' END AS actual_type
               FROM actual)
SELECT coalesce(e.table_name, a.table_name) AS table_name, coalesce(e.column_name, a.column_name) AS column_name,
       e.expected_type, a.actual_type,
       CASE WHEN e.expected_type IS NULL THEN 'unexpected' WHEN a.actual_type IS NULL THEN 'missing'
            WHEN e.expected_type = a.actual_type THEN 'ok' ELSE 'type_mismatch' END AS status
FROM expected e FULL OUTER JOIN typed a ON e.table_name = a.table_name AND e.column_name = a.column_name
