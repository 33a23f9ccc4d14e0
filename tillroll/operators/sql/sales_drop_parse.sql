SELECT file_name, line_no, arrived_at, saleId, netSales, salesUnits, storeId, dateId, productId
FROM typed
