WITH m AS (
  SELECT p.division, p.gender, p.category, t.channel, s.storeId, s.productId, k.datecalendaryear = {year} AS after,
         CASE WHEN isnan(s.netSales) THEN 0 ELSE coalesce(s.netSales, 0) END AS net, coalesce(s.salesUnits, 0) AS units
  FROM sale_records s JOIN calendar_days k ON k.datekey = s.dateId AND k.datecalendaryear IN ({year} - 1, {year})
  JOIN stores t ON t.storeid = s.storeId JOIN products p ON p.productid = s.productId
), flagged AS (
  SELECT *, storeId IN (SELECT storeId FROM m WHERE NOT after) AS open0, storeId IN (SELECT storeId FROM m WHERE after) AS open1 FROM m
), moved AS (
  SELECT division, gender, category, channel,
         sum(CASE WHEN after THEN 0 ELSE net END) AS netBefore, sum(CASE WHEN after THEN net ELSE 0 END) AS netAfter,
         sum(CASE WHEN open1 THEN 0 ELSE -net END) AS closedStores, sum(CASE WHEN open0 THEN 0 ELSE net END) AS openedStores
  FROM flagged GROUP BY ALL
), kept AS (
  SELECT division, gender, category, channel, productId,
         sum(net) FILTER (NOT after) AS n0, sum(net) FILTER (after) AS n1,
         sum(units) FILTER (NOT after) AS u0, sum(units) FILTER (after) AS u1
  FROM flagged WHERE open0 AND open1 GROUP BY ALL
), parts AS (
  SELECT division, gender, category, channel, sum(CASE WHEN n1 IS NULL THEN -n0 ELSE 0 END) AS dropped,
         sum(CASE WHEN n0 IS NULL THEN n1 ELSE 0 END) AS added,
         sum(CASE WHEN u0 > 0 AND n1 IS NOT NULL THEN (u1 - u0) * n0 / u0 ELSE 0 END) AS volume,
         sum(CASE WHEN n0 IS NOT NULL AND n1 IS NOT NULL THEN n1 - n0 ELSE 0 END) AS both_years
  FROM kept GROUP BY ALL
)
SELECT a.*, coalesce(b.dropped, 0.0) AS droppedProducts, coalesce(b.added, 0.0) AS newProducts, coalesce(b.volume, 0.0) AS volume,
       coalesce(b.both_years - b.volume, 0.0) AS price
FROM moved a LEFT JOIN parts b
  ON a.division IS NOT DISTINCT FROM b.division AND a.gender IS NOT DISTINCT FROM b.gender
 AND a.category IS NOT DISTINCT FROM b.category AND a.channel IS NOT DISTINCT FROM b.channel
