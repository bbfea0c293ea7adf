WITH s AS (SELECT 'home_sales' AS table_name, Id, column_name, raw_value
           FROM (SELECT Id, LotFrontage, GarageYrBlt FROM home_sales)
           UNPIVOT (raw_value FOR column_name IN (LotFrontage, GarageYrBlt))),
     h AS (SELECT 'homes_to_score' AS table_name, Id, column_name, raw_value
           FROM (SELECT Id, LotFrontage, BsmtFinSF1, BsmtFinSF2, BsmtUnfSF, TotalBsmtSF, BsmtFullBath,
                        BsmtHalfBath, GarageYrBlt, GarageCars, GarageArea FROM homes_to_score)
           UNPIVOT (raw_value FOR column_name IN (LotFrontage, BsmtFinSF1, BsmtFinSF2, BsmtUnfSF, TotalBsmtSF,
                                                  BsmtFullBath, BsmtHalfBath, GarageYrBlt, GarageCars, GarageArea))),
     a AS (SELECT * FROM s UNION ALL SELECT * FROM h)
SELECT DISTINCT table_name, Id, column_name, raw_value,
       CASE WHEN regexp_replace(raw_value, '^\s+|\s+$', '', 'g') IN ('NA', 'NULL', '') THEN 'missing_token'
            ELSE 'malformed' END AS reason
FROM a WHERE {strict_int:raw_value} IS NULL
