SELECT saleId, netSales, salesUnits, storeId, dateId, productId, count(*) AS copies
FROM sale_records GROUP BY ALL HAVING count(*) >= 2
