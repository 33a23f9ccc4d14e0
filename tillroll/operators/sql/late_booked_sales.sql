, dated_sales AS (
  SELECT * FROM sale_records
  WHERE saleId IS NOT NULL AND dateId IN (SELECT datekey FROM calendar_days WHERE datekey IS NOT NULL)
), later AS (
  SELECT d.dateId,
         (SELECT min(s2.saleId) FROM dated_sales s2 WHERE s2.dateId > d.dateId) AS later_min
  FROM (SELECT DISTINCT dateId FROM dated_sales) d
), booked AS (
  SELECT k.datecalendaryear, k.weekNumber, s.saleId, s.netSales, l.later_min
  FROM dated_sales s
  JOIN (SELECT DISTINCT dateId, datecalendaryear, weekNumber FROM kept) k ON s.dateId = k.dateId
  JOIN later l ON l.dateId = s.dateId
)
SELECT w.datecalendaryear, w.weekNumber,
       coalesce(b.rows, 0) AS rows, coalesce(b.lateRows, 0) AS lateRows,
       coalesce(b.lateNetSales, 0.0) AS lateNetSales
FROM (SELECT DISTINCT datecalendaryear, weekNumber FROM kept) w
LEFT JOIN (
  SELECT datecalendaryear, weekNumber, count(*) AS rows,
         count(*) FILTER (WHERE later_min IS NOT NULL AND saleId > later_min) AS lateRows,
         sum(CASE WHEN later_min IS NOT NULL AND saleId > later_min
                  THEN CASE WHEN netSales IS NULL OR isnan(netSales) THEN 0.0 ELSE netSales END
                  ELSE 0.0 END) AS lateNetSales
  FROM booked GROUP BY ALL
) b ON b.datecalendaryear = w.datecalendaryear AND b.weekNumber = w.weekNumber
