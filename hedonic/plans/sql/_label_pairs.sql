pairs AS (
  SELECT column_name,
         CASE WHEN isnan(SalePrice::DOUBLE) THEN NULL ELSE SalePrice::DOUBLE END AS y,
         CASE WHEN v = 'nan' THEN NULL ELSE TRY_CAST(v AS DOUBLE) END AS x
  FROM (SELECT SalePrice, COLUMNS(* EXCLUDE (Id, SalePrice))::VARCHAR FROM home_sales)
       UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(* EXCLUDE (SalePrice))))
  WHERE column_name IN (SELECT column_name FROM (DESCRIBE SELECT * FROM home_sales)
                        WHERE column_type IN ('BIGINT', 'INTEGER', 'DOUBLE'))),
assoc AS (
  SELECT column_name, regr_count(y, x) AS pairs,
         CASE WHEN regr_count(y, x) >= 2 THEN covar_samp(y, x) END AS covariance,
         CASE WHEN regr_count(y, x) >= 2 AND regr_sxx(y, x) > 0 AND regr_syy(y, x) > 0
              THEN greatest(-1.0, least(1.0, regr_sxy(y, x) / sqrt(regr_sxx(y, x) * regr_syy(y, x)))) END
           AS correlation
  FROM pairs GROUP BY column_name)
