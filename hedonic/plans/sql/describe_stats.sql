WITH {clean_training_sales},
     part AS (SELECT * FROM clean_training_sales WHERE {split_h} < 0.7),
     s AS (SELECT column_name, v FROM (SELECT COLUMNS(*)::VARCHAR FROM part)
           UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))),
     t AS (SELECT column_name, column_type FROM (DESCRIBE SELECT * FROM part)
           WHERE column_type IN ('BIGINT', 'INTEGER', 'DOUBLE')),
     c AS (SELECT s.column_name, CASE WHEN v <> 'nan' THEN TRY_CAST(v AS DOUBLE) END AS x
           FROM s JOIN t USING (column_name)),
     -- Deviations taken about each column's minimum keep large keys exact.
     c2 AS (SELECT *, x - min(x) OVER (PARTITION BY column_name) AS dx FROM c)
SELECT column_name, count(x) AS count, avg(x) AS mean, stddev_samp(dx) AS stddev,
       min(x) AS min, max(x) AS max
FROM c2 GROUP BY column_name
