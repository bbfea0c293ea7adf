SELECT * FROM home_sales
