WITH {clean_training_sales}
SELECT * FROM clean_training_sales
