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
, days AS (
  SELECT datekey AS dateId, datecalendaryear,
         coalesce(CAST(weekofyear(make_date(datecalendaryear, 1, 1)
                  + CAST(datekey - (SELECT a FROM anchor) AS INTEGER)) AS INTEGER), 0) AS weekNumber
  FROM calendar_days WHERE datecalendaryear IS NOT NULL
), versions AS (
  SELECT d.datecalendaryear, d.weekNumber, h.validFrom, h.validTo,
         CASE WHEN h.netSales IS NULL OR isnan(h.netSales) THEN 0.0 ELSE h.netSales END AS net, coalesce(h.salesUnits, 0) AS units
  FROM history h
  JOIN days d ON d.dateId = h.dateId
  JOIN stores t ON t.storeid = h.storeId
  JOIN products p ON p.productid = h.productId
), times AS (
  SELECT DISTINCT arrived_at AS asOf FROM sales_drops UNION ALL SELECT NULL
)
SELECT a.asOf, w.datecalendaryear, w.weekNumber,
       coalesce(sum(v.net), 0.0) AS totalNetSales, CAST(coalesce(sum(v.units), 0) AS BIGINT) AS totalSalesUnits
FROM times a
CROSS JOIN (SELECT DISTINCT datecalendaryear, weekNumber FROM days) w
LEFT JOIN versions v
  ON v.datecalendaryear = w.datecalendaryear AND v.weekNumber = w.weekNumber
 AND (v.validFrom IS NULL OR v.validFrom <= a.asOf)
 AND (v.validTo IS NULL OR a.asOf IS NULL OR v.validTo > a.asOf)
GROUP BY ALL
