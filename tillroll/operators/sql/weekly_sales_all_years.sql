, all_days AS (
  SELECT datekey AS dateId, datecalendaryear,
         coalesce(CAST(weekofyear(make_date(datecalendaryear, 1, 1)
                  + CAST(datekey - (SELECT a FROM anchor) AS INTEGER)) AS INTEGER), 0) AS weekNumber
  FROM calendar_days
  WHERE datecalendaryear IS NOT NULL
), totals AS (
  SELECT p.division, p.gender, p.category, t.channel, d.datecalendaryear, d.weekNumber,
         sum(CASE WHEN s.netSales IS NULL OR isnan(s.netSales) THEN 0.0 ELSE s.netSales END) AS net,
         sum(coalesce(s.salesUnits, 0)) AS units
  FROM sale_records s
  JOIN all_days d ON s.dateId = d.dateId
  JOIN stores t ON s.storeId = t.storeid
  JOIN products p ON s.productId = p.productid
  GROUP BY ALL
)
SELECT p.division, p.gender, p.category, t.channel, w.datecalendaryear, w.weekNumber,
       coalesce(a.net, 0.0) AS totalNetSales, CAST(coalesce(a.units, 0) AS BIGINT) AS totalSalesUnits
FROM (SELECT DISTINCT division, gender, category FROM products) p
CROSS JOIN (SELECT DISTINCT channel FROM stores) t
CROSS JOIN (SELECT DISTINCT datecalendaryear, weekNumber FROM all_days) w
LEFT JOIN totals a
  ON a.division IS NOT DISTINCT FROM p.division AND a.gender IS NOT DISTINCT FROM p.gender
 AND a.category IS NOT DISTINCT FROM p.category AND a.channel IS NOT DISTINCT FROM t.channel
 AND a.datecalendaryear = w.datecalendaryear AND a.weekNumber = w.weekNumber
