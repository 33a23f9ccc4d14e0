WITH per_channel AS (
  SELECT storeid AS storeId, channel, count(*) AS storeRows
  FROM stores WHERE storeid IS NOT NULL GROUP BY ALL
), conflicted AS (
  SELECT storeId FROM per_channel GROUP BY storeId HAVING count(*) >= 2
), sales AS (
  SELECT storeId, count(*) AS saleRows,
         sum(CASE WHEN netSales IS NULL OR isnan(netSales) THEN 0.0 ELSE netSales END) AS netSales
  FROM sale_records GROUP BY storeId
)
SELECT p.storeId, p.channel, p.storeRows,
       CAST(coalesce(s.saleRows, 0) AS BIGINT) AS saleRows, coalesce(s.netSales, 0.0) AS netSales
FROM per_channel p
JOIN conflicted c ON c.storeId = p.storeId
LEFT JOIN sales s ON s.storeId = p.storeId
