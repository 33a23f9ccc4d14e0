-- Shared prefix: the reporting calendar of {year} (anchor taken over the whole
-- calendar), the kept days with their report week (0 for a NULL key), and the
-- matched sales: each sale once per matching kept day, store row and product row.
WITH anchor AS (
  SELECT min(datekey) AS a FROM calendar_days
), dated AS (
  SELECT datekey AS dateId, datecalendarday, datecalendaryear, weeknumberofseason,
         (SELECT a FROM anchor) AS first_date,
         datekey - (SELECT a FROM anchor) AS daysSinceStart,
         DATE '{year}-01-01' + CAST(datekey - (SELECT a FROM anchor) AS INTEGER) AS date
  FROM calendar_days
  WHERE datecalendaryear = {year}
), reporting AS (
  SELECT *, CAST(weekofyear(date) AS INTEGER) AS weekNumber FROM dated
), kept AS (
  SELECT dateId, datecalendaryear, weeknumberofseason, date,
         coalesce(weekNumber, 0) AS weekNumber
  FROM reporting
), matched AS (
  SELECT s.saleId, s.netSales, s.salesUnits, s.storeId, s.dateId, s.productId,
         CASE WHEN s.netSales IS NULL OR isnan(s.netSales) THEN 0.0 ELSE s.netSales END AS net0,
         coalesce(s.salesUnits, 0) AS units0,
         k.datecalendaryear, k.weekNumber, k.date, k.weeknumberofseason,
         t.channel, t.country, p.division, p.gender, p.category
  FROM sale_records s
  JOIN kept k ON s.dateId = k.dateId
  JOIN stores t ON s.storeId = t.storeid
  JOIN products p ON s.productId = p.productid
), report AS (
  SELECT p.division, p.gender, p.category, t.channel, w.datecalendaryear, w.weekNumber,
         coalesce(a.net, 0.0) AS totalNetSales, CAST(coalesce(a.units, 0) AS BIGINT) AS totalSalesUnits
  FROM (SELECT DISTINCT division, gender, category FROM products) p
  CROSS JOIN (SELECT DISTINCT channel FROM stores) t
  CROSS JOIN (SELECT DISTINCT datecalendaryear, weekNumber FROM kept) w
  LEFT JOIN (
    SELECT division, gender, category, channel, datecalendaryear, weekNumber,
           sum(net0) AS net, sum(units0) AS units
    FROM matched GROUP BY ALL
  ) a
    ON a.division IS NOT DISTINCT FROM p.division AND a.gender IS NOT DISTINCT FROM p.gender
   AND a.category IS NOT DISTINCT FROM p.category AND a.channel IS NOT DISTINCT FROM t.channel
   AND a.datecalendaryear = w.datecalendaryear AND a.weekNumber = w.weekNumber
)
