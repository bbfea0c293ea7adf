WITH e AS (SELECT DISTINCT * FROM listing_feed),
     k AS (SELECT *, lower(regexp_replace(op, '^\s+|\s+$', '', 'g')) AS kind FROM e)
SELECT feed_id, Id, kind AS op, timezone('UTC', event_time) AS event_time,
       timezone('UTC', arrived_at) AS arrived_at,
       floor((epoch_us(arrived_at) - epoch_us(event_time)) / 1000000)::BIGINT AS lateness_seconds,
       Neighborhood, OverallQual, GrLivArea, TotalBsmtSF, GarageCars, YearBuilt, LotFrontage
FROM k WHERE kind IN ('list', 'revise', 'withdraw') AND arrived_at >= event_time
