, totals AS (
  SELECT division, gender, category, channel, datecalendaryear, date,
         sum(net0) AS net, sum(units0) AS units
  FROM matched GROUP BY ALL
)
SELECT p.division, p.gender, p.category, t.channel, w.datecalendaryear, w.date,
       coalesce(a.net, 0.0) AS totalNetSales, CAST(coalesce(a.units, 0) AS BIGINT) AS totalSalesUnits
FROM (SELECT DISTINCT division, gender, category FROM products) p
CROSS JOIN (SELECT DISTINCT channel FROM stores) t
CROSS JOIN (SELECT DISTINCT datecalendaryear, date FROM kept) w
LEFT JOIN totals a
  ON a.division IS NOT DISTINCT FROM p.division AND a.gender IS NOT DISTINCT FROM p.gender
 AND a.category IS NOT DISTINCT FROM p.category AND a.channel IS NOT DISTINCT FROM t.channel
 AND a.datecalendaryear = w.datecalendaryear AND a.date IS NOT DISTINCT FROM w.date
