WITH s AS (SELECT column_name, v FROM (SELECT COLUMNS(*)::VARCHAR FROM homes_to_score)
           UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))),
     t AS (SELECT column_name, column_type FROM (DESCRIBE SELECT * FROM homes_to_score)),
     c AS (SELECT s.column_name, t.column_type,
                  CASE WHEN t.column_type <> 'VARCHAR' AND v <> 'nan' THEN TRY_CAST(v AS DOUBLE)
                       WHEN t.column_type = 'VARCHAR'
                            AND regexp_full_match(regexp_replace(v, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?')
                       THEN TRY_CAST(regexp_replace(v, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS x,
                  CASE WHEN t.column_type = 'VARCHAR' THEN v END AS txt
           FROM s JOIN t USING (column_name)),
     -- Deviations taken about each column's minimum keep large keys exact.
     c2 AS (SELECT *, x - min(x) OVER (PARTITION BY column_name) AS dx FROM c)
SELECT column_name,
       CASE column_type WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int'
            WHEN 'DOUBLE' THEN 'double' WHEN 'VARCHAR' THEN 'string' END AS data_type,
       CASE WHEN column_type = 'VARCHAR' THEN count(txt) ELSE count(x) END AS count, count(x) AS numbers,
       avg(x) AS mean, stddev_samp(dx) AS stddev, min(x) AS min,
       quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75,
       max(x) AS max, min(txt) AS min_text, max(txt) AS max_text
FROM c2 GROUP BY column_name, column_type
