WITH a AS (SELECT DISTINCT Id FROM homes_to_score), b AS (SELECT DISTINCT Id FROM price_template)
SELECT Id, 'not_in_template' AS status FROM a WHERE Id NOT IN (SELECT Id FROM b)
UNION ALL
SELECT Id, 'not_to_score' FROM b WHERE Id NOT IN (SELECT Id FROM a)
