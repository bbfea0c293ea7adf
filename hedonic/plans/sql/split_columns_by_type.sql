WITH t AS (SELECT 'home_sales' AS table_name, column_name, column_type,
                  row_number() OVER () AS position FROM (DESCRIBE SELECT * FROM home_sales)
           UNION ALL
           SELECT 'homes_to_score', column_name, column_type, row_number() OVER ()
           FROM (DESCRIBE SELECT * FROM homes_to_score))
SELECT table_name, column_name, position::INTEGER AS position,
       CASE column_type WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int'
            WHEN 'DOUBLE' THEN 'double' WHEN 'VARCHAR' THEN 'string' END AS data_type,
       CASE WHEN column_name = 'Id' THEN 'key' WHEN column_name = 'SalePrice' THEN 'label'
            WHEN column_type = 'VARCHAR' THEN 'categorical' ELSE 'numeric' END AS role
FROM t
