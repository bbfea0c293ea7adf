WITH {label_pairs}
SELECT column_name, pairs, covariance,
       row_number() OVER (ORDER BY covariance DESC NULLS LAST, column_name)::INTEGER AS rank
FROM assoc
