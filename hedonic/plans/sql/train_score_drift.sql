WITH score AS (SELECT * REPLACE ({strict_int:BsmtFinSF1} AS BsmtFinSF1, {strict_int:BsmtFinSF2} AS BsmtFinSF2,
                                 {strict_int:BsmtUnfSF} AS BsmtUnfSF, {strict_int:TotalBsmtSF} AS TotalBsmtSF,
                                 {strict_int:BsmtFullBath} AS BsmtFullBath, {strict_int:BsmtHalfBath} AS BsmtHalfBath,
                                 {strict_int:GarageCars} AS GarageCars, {strict_int:GarageArea} AS GarageArea)
               FROM homes_to_score),
     tt AS (SELECT column_name, column_type FROM (DESCRIBE SELECT * FROM home_sales)),
     st AS (SELECT column_name, column_type FROM (DESCRIBE SELECT * FROM score)),
     tc AS (SELECT column_name, v FROM (SELECT COLUMNS(*)::VARCHAR FROM home_sales)
            UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))),
     sc AS (SELECT column_name, v FROM (SELECT COLUMNS(*)::VARCHAR FROM score)
            UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))),
     ta AS (SELECT column_name, count(*) AS train_rows,
                   count(*) FILTER (WHERE v IS NULL OR (column_type = 'DOUBLE' AND v = 'nan')) AS train_missing,
                   avg(TRY_CAST(v AS DOUBLE)) FILTER (WHERE column_type <> 'VARCHAR' AND v <> 'nan') AS train_mean
            FROM tc JOIN tt USING (column_name) GROUP BY column_name),
     sa AS (SELECT column_name, count(*) AS score_rows,
                   count(*) FILTER (WHERE v IS NULL OR (column_type = 'DOUBLE' AND v = 'nan')) AS score_missing,
                   avg(TRY_CAST(v AS DOUBLE)) FILTER (WHERE column_type <> 'VARCHAR' AND v <> 'nan') AS score_mean
            FROM sc JOIN st USING (column_name) GROUP BY column_name),
     texts AS (SELECT column_name FROM tt WHERE column_type = 'VARCHAR'
               INTERSECT SELECT column_name FROM st WHERE column_type = 'VARCHAR'),
     seen AS (SELECT DISTINCT column_name, v FROM tc WHERE v IS NOT NULL),
     un AS (SELECT column_name,
                   avg(CASE WHEN EXISTS (SELECT 1 FROM seen WHERE seen.column_name = sc.column_name AND seen.v = sc.v)
                            THEN 0.0 ELSE 1.0 END) AS unseen_share
            FROM sc JOIN texts USING (column_name) WHERE v IS NOT NULL GROUP BY column_name)
SELECT column_name, train_rows, score_rows, train_missing, score_missing, train_mean, score_mean, unseen_share
FROM ta JOIN sa USING (column_name) LEFT JOIN un USING (column_name)
WHERE column_name <> 'Id'
