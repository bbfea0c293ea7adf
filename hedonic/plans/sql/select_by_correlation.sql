WITH {label_pairs},
     cols AS (SELECT column_name, column_type FROM (DESCRIBE SELECT * FROM home_sales))
SELECT c.column_name,
       CASE WHEN c.column_type <> 'VARCHAR' AND c.column_name NOT IN ('Id', 'SalePrice') THEN a.correlation END
         AS correlation,
       CASE WHEN c.column_type <> 'VARCHAR' AND c.column_name NOT IN ('Id', 'SalePrice')
            THEN coalesce(abs(a.correlation) >= 0.1, false) ELSE true END AS keep
FROM cols c LEFT JOIN assoc a USING (column_name)
