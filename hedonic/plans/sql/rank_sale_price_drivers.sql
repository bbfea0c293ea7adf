WITH {label_pairs}
SELECT column_name, pairs, covariance, correlation,
       row_number() OVER (ORDER BY correlation DESC NULLS LAST, column_name)::INTEGER AS rank,
       coalesce(abs(correlation) >= 0.1, false) AS keep
FROM assoc
