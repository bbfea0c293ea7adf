SELECT Id, {strict_int:BsmtFinSF1} AS BsmtFinSF1, {strict_int:BsmtFinSF2} AS BsmtFinSF2,
       {strict_int:BsmtUnfSF} AS BsmtUnfSF, {strict_int:TotalBsmtSF} AS TotalBsmtSF,
       {strict_int:GarageCars} AS GarageCars, {strict_int:GarageArea} AS GarageArea,
       {strict_int:BsmtFullBath} AS BsmtFullBath, {strict_int:BsmtHalfBath} AS BsmtHalfBath
FROM homes_to_score
