WITH s AS (SELECT Id, SalePrice, GrLivArea, OverallQual,
                  lower(regexp_replace(Neighborhood, '^\s+|\s+$', '', 'g')) AS place
           FROM (SELECT DISTINCT * FROM home_sales) WHERE SalePrice IS NOT NULL),
     h AS (SELECT DISTINCT Id, GrLivArea, OverallQual,
                  lower(regexp_replace(Neighborhood, '^\s+|\s+$', '', 'g')) AS place
           FROM homes_to_score),
     r AS (SELECT h.Id, s.Id AS sale_id, s.SalePrice AS sale_price, s.GrLivArea - h.GrLivArea AS area_difference,
                  row_number() OVER (PARTITION BY h.Id ORDER BY abs(s.GrLivArea - h.GrLivArea), s.Id, s.SalePrice,
                                                                s.GrLivArea) AS rank
           FROM h JOIN s ON h.place = s.place AND h.OverallQual = s.OverallQual AND h.GrLivArea IS NOT NULL
                        AND s.GrLivArea IS NOT NULL)
SELECT Id, CAST(rank AS INTEGER) AS rank, sale_id, sale_price, area_difference FROM r WHERE rank <= 5
