, combos AS (
  SELECT s.netSales, md.m * ms.m * mp.m AS c
  FROM sale_records s
  JOIN (SELECT dateId, count(*) AS m FROM kept WHERE dateId IS NOT NULL GROUP BY dateId) md ON s.dateId = md.dateId
  JOIN (SELECT storeid, count(*) AS m FROM stores WHERE storeid IS NOT NULL GROUP BY storeid) ms ON s.storeId = ms.storeid
  JOIN (SELECT productid, count(*) AS m FROM products WHERE productid IS NOT NULL GROUP BY productid) mp ON s.productId = mp.productid
)
SELECT (SELECT count(*) FROM sale_records) AS saleRows,
       (SELECT count(*) FROM combos) AS matchedRows,
       (SELECT CAST(coalesce(sum(c), 0) AS BIGINT) FROM combos) AS countedRows,
       (SELECT coalesce(sum(totalNetSales), 0.0) FROM report) AS reportNetSales,
       (SELECT CAST(coalesce(sum(totalSalesUnits), 0) AS BIGINT) FROM report) AS reportUnits,
       (SELECT coalesce(sum(CASE WHEN netSales IS NULL OR isnan(netSales) THEN 0.0 ELSE netSales END * c), 0.0) FROM combos) AS countedNetSales
