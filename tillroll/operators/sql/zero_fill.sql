SELECT coalesce(saleId, 0) AS saleId,
       CASE WHEN netSales IS NULL OR isnan(netSales) THEN 0.0 ELSE netSales END AS netSales,
       coalesce(salesUnits, 0) AS salesUnits, coalesce(storeId, 0) AS storeId,
       coalesce(dateId, 0) AS dateId, productId
FROM sale_records
