, flagged AS (
  SELECT s.netSales,
         (s.storeId IS NULL OR s.dateId IS NULL OR s.productId IS NULL) AS null_key,
         (s.storeId IS NOT NULL AND s.storeId NOT IN (SELECT storeid FROM stores WHERE storeid IS NOT NULL)) AS unknown_store,
         (s.productId IS NOT NULL AND s.productId NOT IN (SELECT productid FROM products WHERE productid IS NOT NULL)) AS unknown_product,
         (s.dateId IS NOT NULL AND s.dateId NOT IN (SELECT datekey FROM calendar_days WHERE datekey IS NOT NULL)) AS unknown_day
  FROM sale_records s
), tagged AS (
  SELECT 'null_key' AS reason, netSales FROM flagged WHERE null_key
  UNION ALL SELECT 'unknown_store', netSales FROM flagged WHERE unknown_store
  UNION ALL SELECT 'unknown_product', netSales FROM flagged WHERE unknown_product
  UNION ALL SELECT 'unknown_day', netSales FROM flagged WHERE unknown_day
)
SELECT reason, count(*) AS rows,
       coalesce(sum(CASE WHEN netSales IS NULL OR isnan(netSales) THEN 0.0 ELSE netSales END), 0.0) AS netSales
FROM tagged GROUP BY reason
