WITH e AS (SELECT DISTINCT * FROM listing_feed),
     k AS (SELECT *, lower(regexp_replace(op, '^\s+|\s+$', '', 'g')) AS kind FROM e)
SELECT CAST(timezone('UTC', event_time) AS DATE) AS day,
       count(*) FILTER (WHERE kind = 'list') AS listed,
       count(*) FILTER (WHERE kind = 'revise') AS revised,
       count(*) FILTER (WHERE kind = 'withdraw') AS withdrawn,
       count(*) FILTER (WHERE epoch_us(arrived_at) - epoch_us(event_time) > 3600000000) AS late,
       count(DISTINCT Id) AS listings
FROM k GROUP BY 1
