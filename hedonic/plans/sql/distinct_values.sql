SELECT DISTINCT LotFrontage AS value FROM home_sales
