SELECT row_number() OVER (ORDER BY SalePrice DESC NULLS LAST, Id) AS position, Id, SalePrice
FROM home_sales
