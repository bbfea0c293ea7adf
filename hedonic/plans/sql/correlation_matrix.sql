WITH numeric_cols AS (SELECT column_name FROM (DESCRIBE SELECT * FROM home_sales)
                      WHERE column_type IN ('BIGINT', 'INTEGER', 'DOUBLE') AND column_name <> 'Id'),
     rows_ AS (SELECT row_number() OVER () AS rid, * EXCLUDE (Id) FROM home_sales),
     l AS (SELECT rid, column_name, CASE WHEN v = 'nan' THEN NULL ELSE TRY_CAST(v AS DOUBLE) END AS x
           FROM (SELECT rid, COLUMNS(* EXCLUDE (rid))::VARCHAR FROM rows_)
                UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(* EXCLUDE (rid))))
           WHERE column_name IN (SELECT column_name FROM numeric_cols)),
     p AS (SELECT a.column_name AS column_a, b.column_name AS column_b, a.x AS xa, b.x AS xb
           FROM l a JOIN l b ON a.rid = b.rid AND a.column_name < b.column_name)
SELECT column_a, column_b, regr_count(xa, xb) AS pairs,
       CASE WHEN regr_count(xa, xb) >= 2 AND regr_sxx(xa, xb) > 0 AND regr_syy(xa, xb) > 0
            THEN greatest(-1.0, least(1.0, regr_sxy(xa, xb) / sqrt(regr_sxx(xa, xb) * regr_syy(xa, xb)))) END
         AS correlation
FROM p GROUP BY column_a, column_b
