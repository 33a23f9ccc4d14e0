, observed AS (
  SELECT division, category, productId, weekNumber,
         ln(sum(salesUnits)) AS y, ln(sum(netSales) / sum(salesUnits)) AS x
  FROM matched WHERE salesUnits > 0 AND netSales IS NOT NULL AND NOT isnan(netSales)
  GROUP BY division, category, productId, weekNumber HAVING sum(netSales) > 0
), centred AS (
  SELECT division, category, x - avg(x) OVER w AS x, y - avg(y) OVER w AS y
  FROM observed WINDOW w AS (PARTITION BY division, category, productId)
)
SELECT division, category, count(*) AS observations,
       CASE WHEN sum(x * x) >= 1e-12 THEN sum(x * y) / sum(x * x) END AS elasticity
FROM centred GROUP BY division, category
