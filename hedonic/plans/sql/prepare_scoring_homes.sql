WITH aligned AS (
  SELECT * REPLACE ({strict_int:BsmtFinSF1} AS BsmtFinSF1, {strict_int:BsmtUnfSF} AS BsmtUnfSF,
                    {strict_int:TotalBsmtSF} AS TotalBsmtSF, {strict_int:BsmtFullBath} AS BsmtFullBath,
                    {strict_int:GarageCars} AS GarageCars, {strict_int:GarageArea} AS GarageArea)
  FROM (SELECT * EXCLUDE (MSSubClass, OverallCond, BsmtFinSF2, LowQualFinSF, BsmtHalfBath,
                          BedroomAbvGr, EnclosedPorch, ThreeSsnPorch, ScreenPorch, PoolArea,
                          MiscVal, MoSold, YrSold) FROM homes_to_score))
SELECT * REPLACE (
    coalesce(Alley, (SELECT null_fill FROM column_spec WHERE column_name = 'Alley')) AS Alley,
    coalesce(PoolQC, (SELECT null_fill FROM column_spec WHERE column_name = 'PoolQC')) AS PoolQC,
    coalesce(Fence, (SELECT null_fill FROM column_spec WHERE column_name = 'Fence')) AS Fence,
    coalesce(MiscFeature, (SELECT null_fill FROM column_spec WHERE column_name = 'MiscFeature')) AS MiscFeature,
    coalesce(FireplaceQu, (SELECT null_fill FROM column_spec WHERE column_name = 'FireplaceQu')) AS FireplaceQu)
FROM (SELECT DISTINCT * FROM aligned)
