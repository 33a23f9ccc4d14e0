SELECT DISTINCT saleId, netSales, salesUnits, storeId, dateId, productId FROM sale_records
