WITH {clean_training_sales},
     fit AS (SELECT * FROM clean_training_sales WHERE {split_h} < 0.7 AND SalePrice IS NOT NULL),
     texts AS (SELECT column_name FROM (DESCRIBE SELECT * FROM fit) WHERE column_type = 'VARCHAR'),
     s AS (SELECT column_name, v FROM (SELECT COLUMNS(*)::VARCHAR FROM fit)
           UNPIVOT (v FOR column_name IN (COLUMNS(*)))),
     counted AS (SELECT column_name, v AS value, count(*) AS frequency
                 FROM s JOIN texts USING (column_name) GROUP BY column_name, v),
     indexed AS (SELECT column_name, value, frequency,
                        (row_number() OVER (PARTITION BY column_name ORDER BY frequency DESC, value) - 1)::INTEGER
                          AS index
                 FROM counted)
SELECT * FROM indexed
UNION ALL
SELECT t.column_name, NULL AS value, 0 AS frequency,
       (SELECT count(*) FROM counted c WHERE c.column_name = t.column_name)::INTEGER AS index
FROM texts t
