SELECT saleId, sum(n) AS rows, count(*) AS variants
FROM (
  SELECT saleId, netSales, salesUnits, storeId, dateId, productId, count(*) AS n
  FROM sale_records WHERE saleId IS NOT NULL GROUP BY ALL
)
GROUP BY saleId HAVING count(*) >= 2
