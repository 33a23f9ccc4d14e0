, totals AS (
  SELECT productId, channel, datecalendaryear, weekNumber, sum(net0) AS net, sum(units0) AS units
  FROM matched GROUP BY ALL
)
SELECT p.productId, t.channel, w.datecalendaryear, w.weekNumber,
       coalesce(a.net, 0.0) AS totalNetSales, CAST(coalesce(a.units, 0) AS BIGINT) AS totalSalesUnits
FROM (SELECT DISTINCT productid AS productId FROM products) p
CROSS JOIN (SELECT DISTINCT channel FROM stores) t
CROSS JOIN (SELECT DISTINCT datecalendaryear, weekNumber FROM kept) w
LEFT JOIN totals a
  ON a.productId IS NOT DISTINCT FROM p.productId AND a.channel IS NOT DISTINCT FROM t.channel
 AND a.datecalendaryear = w.datecalendaryear AND a.weekNumber = w.weekNumber
