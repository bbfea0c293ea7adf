WITH {label_pairs}
SELECT column_name, correlation,
       row_number() OVER (ORDER BY correlation DESC NULLS LAST, column_name)::INTEGER AS rank
FROM assoc
