, counted AS (
  SELECT saleId, netSales, salesUnits, storeId, dateId, productId, arrived_at
  FROM checked WHERE reason IS NULL AND saleId IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY saleId, arrived_at ORDER BY file_name DESC, line_no DESC) = 1
), history AS (
  SELECT s.saleId, s.netSales, s.salesUnits, s.storeId, s.dateId, s.productId,
         CAST(NULL AS TIMESTAMP) AS validFrom, f.arrived_at AS validTo
  FROM sale_records s
  LEFT JOIN (SELECT saleId, min(arrived_at) AS arrived_at FROM counted GROUP BY saleId) f ON f.saleId = s.saleId
  UNION ALL
  SELECT saleId, netSales, salesUnits, storeId, dateId, productId, arrived_at,
         lead(arrived_at) OVER (PARTITION BY saleId ORDER BY arrived_at)
  FROM counted
)
SELECT * FROM history
