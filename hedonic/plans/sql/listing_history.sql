WITH e AS (SELECT DISTINCT *, lower(regexp_replace(op, '^\s+|\s+$', '', 'g')) AS kind FROM listing_feed),
     known AS (SELECT * FROM e WHERE kind IN ('list', 'revise', 'withdraw')),
     t AS (SELECT DISTINCT Id, event_time AS at FROM known),
     f AS (SELECT t.Id, t.at,
             arg_max(Neighborhood, (e.event_time, e.feed_id)) FILTER (WHERE kind <> 'withdraw' AND Neighborhood IS NOT NULL) AS Neighborhood,
             arg_max(OverallQual, (e.event_time, e.feed_id)) FILTER (WHERE kind <> 'withdraw' AND OverallQual IS NOT NULL) AS OverallQual,
             arg_max(GrLivArea, (e.event_time, e.feed_id)) FILTER (WHERE kind <> 'withdraw' AND GrLivArea IS NOT NULL) AS GrLivArea,
             arg_max(TotalBsmtSF, (e.event_time, e.feed_id)) FILTER (WHERE kind <> 'withdraw' AND TotalBsmtSF IS NOT NULL) AS TotalBsmtSF,
             arg_max(GarageCars, (e.event_time, e.feed_id)) FILTER (WHERE kind <> 'withdraw' AND GarageCars IS NOT NULL) AS GarageCars,
             arg_max(YearBuilt, (e.event_time, e.feed_id)) FILTER (WHERE kind <> 'withdraw' AND YearBuilt IS NOT NULL) AS YearBuilt,
             arg_max(LotFrontage, (e.event_time, e.feed_id)) FILTER (WHERE kind <> 'withdraw' AND LotFrontage IS NOT NULL) AS LotFrontage,
             arg_max(kind, (e.event_time, e.feed_id)) AS kind
           FROM t JOIN known e ON e.Id = t.Id AND e.event_time <= t.at GROUP BY t.Id, t.at),
     base AS (SELECT DISTINCT Id, Neighborhood, OverallQual, GrLivArea, {strict_int:TotalBsmtSF} AS TotalBsmtSF, {strict_int:GarageCars} AS GarageCars, YearBuilt, LotFrontage
              FROM homes_to_score)
SELECT f.Id, timezone('UTC', f.at) AS valid_from,
       timezone('UTC', lead(f.at) OVER (PARTITION BY f.Id ORDER BY f.at)) AS valid_to,
       CASE WHEN f.kind = 'withdraw' THEN 'withdrawn' ELSE 'active' END AS status,
       coalesce(f.Neighborhood, b.Neighborhood) AS Neighborhood,
       coalesce(f.OverallQual, b.OverallQual) AS OverallQual,
       coalesce(f.GrLivArea, b.GrLivArea) AS GrLivArea,
       coalesce(f.TotalBsmtSF, b.TotalBsmtSF) AS TotalBsmtSF,
       coalesce(f.GarageCars, b.GarageCars) AS GarageCars,
       coalesce(f.YearBuilt, b.YearBuilt) AS YearBuilt,
       coalesce(f.LotFrontage, b.LotFrontage) AS LotFrontage
FROM f LEFT JOIN base b USING (Id)
