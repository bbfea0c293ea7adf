WITH {clean_training_sales},
     fit AS (SELECT * FROM clean_training_sales WHERE {split_h} < 0.7 AND SalePrice IS NOT NULL),
     m AS (SELECT avg(LotArea) AS LotArea,
                  avg(OverallQual) AS OverallQual,
                  avg(YearBuilt) AS YearBuilt,
                  avg(YearRemodAdd) AS YearRemodAdd,
                  avg(BsmtFinSF1) AS BsmtFinSF1,
                  avg(BsmtUnfSF) AS BsmtUnfSF,
                  avg(TotalBsmtSF) AS TotalBsmtSF,
                  avg(FirstFlrSF) AS FirstFlrSF,
                  avg(SecondFlrSF) AS SecondFlrSF,
                  avg(GrLivArea) AS GrLivArea,
                  avg(BsmtFullBath) AS BsmtFullBath,
                  avg(FullBath) AS FullBath,
                  avg(HalfBath) AS HalfBath,
                  avg(KitchenAbvGr) AS KitchenAbvGr,
                  avg(TotRmsAbvGrd) AS TotRmsAbvGrd,
                  avg(Fireplaces) AS Fireplaces,
                  avg(GarageCars) AS GarageCars,
                  avg(GarageArea) AS GarageArea,
                  avg(WoodDeckSF) AS WoodDeckSF,
                  avg(OpenPorchSF) AS OpenPorchSF,
                  avg(MasVnrArea) FILTER (WHERE NOT isnan(MasVnrArea)) AS MasVnrArea
           FROM fit)
SELECT c.Id,
       coalesce(c.LotArea, trunc(m.LotArea)::INTEGER) AS LotArea,
       coalesce(c.OverallQual, trunc(m.OverallQual)::INTEGER) AS OverallQual,
       coalesce(c.YearBuilt, trunc(m.YearBuilt)::INTEGER) AS YearBuilt,
       coalesce(c.YearRemodAdd, trunc(m.YearRemodAdd)::INTEGER) AS YearRemodAdd,
       CASE WHEN c.MasVnrArea IS NULL OR isnan(c.MasVnrArea) THEN m.MasVnrArea ELSE c.MasVnrArea END AS MasVnrArea,
       coalesce(c.BsmtFinSF1, trunc(m.BsmtFinSF1)::INTEGER) AS BsmtFinSF1,
       coalesce(c.BsmtUnfSF, trunc(m.BsmtUnfSF)::INTEGER) AS BsmtUnfSF,
       coalesce(c.TotalBsmtSF, trunc(m.TotalBsmtSF)::INTEGER) AS TotalBsmtSF,
       coalesce(c.FirstFlrSF, trunc(m.FirstFlrSF)::INTEGER) AS FirstFlrSF,
       coalesce(c.SecondFlrSF, trunc(m.SecondFlrSF)::INTEGER) AS SecondFlrSF,
       coalesce(c.GrLivArea, trunc(m.GrLivArea)::INTEGER) AS GrLivArea,
       coalesce(c.BsmtFullBath, trunc(m.BsmtFullBath)::INTEGER) AS BsmtFullBath,
       coalesce(c.FullBath, trunc(m.FullBath)::INTEGER) AS FullBath,
       coalesce(c.HalfBath, trunc(m.HalfBath)::INTEGER) AS HalfBath,
       coalesce(c.KitchenAbvGr, trunc(m.KitchenAbvGr)::INTEGER) AS KitchenAbvGr,
       coalesce(c.TotRmsAbvGrd, trunc(m.TotRmsAbvGrd)::INTEGER) AS TotRmsAbvGrd,
       coalesce(c.Fireplaces, trunc(m.Fireplaces)::INTEGER) AS Fireplaces,
       coalesce(c.GarageCars, trunc(m.GarageCars)::INTEGER) AS GarageCars,
       coalesce(c.GarageArea, trunc(m.GarageArea)::INTEGER) AS GarageArea,
       coalesce(c.WoodDeckSF, trunc(m.WoodDeckSF)::INTEGER) AS WoodDeckSF,
       coalesce(c.OpenPorchSF, trunc(m.OpenPorchSF)::INTEGER) AS OpenPorchSF
FROM clean_training_sales c CROSS JOIN m
