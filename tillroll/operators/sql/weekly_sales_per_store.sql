, totals AS (
  SELECT storeId, datecalendaryear, weekNumber, sum(net0) AS net, sum(units0) AS units
  FROM matched GROUP BY ALL
)
SELECT t.storeId, w.datecalendaryear, w.weekNumber,
       coalesce(a.net, 0.0) AS totalNetSales, CAST(coalesce(a.units, 0) AS BIGINT) AS totalSalesUnits
FROM (SELECT DISTINCT storeid AS storeId FROM stores) t
CROSS JOIN (SELECT DISTINCT datecalendaryear, weekNumber FROM kept) w
LEFT JOIN totals a
  ON a.storeId IS NOT DISTINCT FROM t.storeId
 AND a.datecalendaryear = w.datecalendaryear AND a.weekNumber = w.weekNumber
