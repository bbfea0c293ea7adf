WITH {clean_training_sales},
     ints AS (SELECT column_name FROM (DESCRIBE SELECT * FROM clean_training_sales)
              WHERE column_type = 'INTEGER' AND column_name NOT IN ('Id', 'SalePrice')),
     s AS (SELECT column_name, v FROM (SELECT COLUMNS(*)::VARCHAR FROM clean_training_sales)
           UNPIVOT (v FOR column_name IN (COLUMNS(*)))),
     counted AS (SELECT column_name, v AS value_text, count(*) AS frequency
                 FROM s JOIN ints USING (column_name) GROUP BY column_name, v)
SELECT column_name, value_text, frequency,
       (row_number() OVER (PARTITION BY column_name ORDER BY frequency DESC, value_text) - 1)::INTEGER AS index
FROM counted
