WITH v AS (SELECT *, count(*) AS n FROM home_sales GROUP BY ALL)
SELECT Id, sum(n)::BIGINT AS copies, count(*) AS versions, min(SalePrice) AS min_price,
       max(SalePrice) AS max_price
FROM v GROUP BY Id HAVING count(*) >= 2
