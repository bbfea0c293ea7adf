SELECT 'home_sales' AS table_name, (SELECT count(*) FROM home_sales) AS row_count,
       (SELECT count(*) FROM (DESCRIBE SELECT * FROM home_sales))::INTEGER AS column_count
UNION ALL
SELECT 'homes_to_score', (SELECT count(*) FROM homes_to_score),
       (SELECT count(*) FROM (DESCRIBE SELECT * FROM homes_to_score))::INTEGER
