WITH {clean_training_sales},
     ids AS (SELECT DISTINCT Id FROM clean_training_sales)
SELECT Id, {split_h} AS h, CASE WHEN {split_h} < 0.7 THEN 'train' ELSE 'holdout' END AS part FROM ids
