WITH e AS (SELECT DISTINCT * FROM listing_feed),
     k AS (SELECT *, lower(regexp_replace(op, '^\s+|\s+$', '', 'g')) AS kind FROM e),
     known AS (SELECT * FROM k WHERE kind IN ('list', 'revise', 'withdraw')),
     f AS (SELECT Id,
                  arg_max(Neighborhood, (event_time, feed_id)) FILTER (WHERE kind <> 'withdraw' AND Neighborhood IS NOT NULL) AS Neighborhood,
                  arg_max(OverallQual, (event_time, feed_id)) FILTER (WHERE kind <> 'withdraw' AND OverallQual IS NOT NULL) AS OverallQual,
                  arg_max(GrLivArea, (event_time, feed_id)) FILTER (WHERE kind <> 'withdraw' AND GrLivArea IS NOT NULL) AS GrLivArea,
                  arg_max(TotalBsmtSF, (event_time, feed_id)) FILTER (WHERE kind <> 'withdraw' AND TotalBsmtSF IS NOT NULL) AS TotalBsmtSF,
                  arg_max(GarageCars, (event_time, feed_id)) FILTER (WHERE kind <> 'withdraw' AND GarageCars IS NOT NULL) AS GarageCars,
                  arg_max(YearBuilt, (event_time, feed_id)) FILTER (WHERE kind <> 'withdraw' AND YearBuilt IS NOT NULL) AS YearBuilt,
                  arg_max(LotFrontage, (event_time, feed_id)) FILTER (WHERE kind <> 'withdraw' AND LotFrontage IS NOT NULL) AS LotFrontage,
                  arg_max(kind, (event_time, feed_id)) AS last_kind,
                  max(event_time) AS last_event_time,
                  count(DISTINCT feed_id) AS events
           FROM known GROUP BY Id),
     base AS (SELECT DISTINCT Id, Neighborhood, OverallQual, GrLivArea, {strict_int:TotalBsmtSF} AS TotalBsmtSF,
                     {strict_int:GarageCars} AS GarageCars, YearBuilt, LotFrontage
              FROM homes_to_score)
SELECT f.Id, coalesce(f.Neighborhood, b.Neighborhood) AS Neighborhood,
       coalesce(f.OverallQual, b.OverallQual) AS OverallQual, coalesce(f.GrLivArea, b.GrLivArea) AS GrLivArea,
       coalesce(f.TotalBsmtSF, b.TotalBsmtSF) AS TotalBsmtSF, coalesce(f.GarageCars, b.GarageCars) AS GarageCars,
       coalesce(f.YearBuilt, b.YearBuilt) AS YearBuilt, coalesce(f.LotFrontage, b.LotFrontage) AS LotFrontage,
       timezone('UTC', f.last_event_time) AS last_event_time, f.events
FROM f LEFT JOIN base b USING (Id)
WHERE f.last_kind <> 'withdraw'
