SELECT w.datecalendaryear, w.weekNumber, coalesce(a.stores, 0) AS stores, coalesce(a.net, 0.0) AS netSales
FROM (SELECT DISTINCT datecalendaryear, weekNumber FROM kept) w
LEFT JOIN (
  SELECT datecalendaryear, weekNumber, count(DISTINCT storeId) AS stores, sum(net0) AS net
  FROM matched GROUP BY ALL
) a ON a.datecalendaryear = w.datecalendaryear AND a.weekNumber = w.weekNumber
