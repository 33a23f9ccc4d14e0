, sold AS (
  SELECT *, round(netSales / salesUnits, 4) AS price FROM matched
  WHERE salesUnits > 0 AND netSales IS NOT NULL AND NOT isnan(netSales)
), regular AS (
  SELECT productId, price AS regular FROM (SELECT productId, price, count(*) AS sales FROM sold GROUP BY ALL)
  QUALIFY row_number() OVER (PARTITION BY productId ORDER BY sales DESC, price DESC) = 1
)
SELECT division, gender, category, channel, datecalendaryear, weekNumber, CAST(sum(salesUnits) AS BIGINT) AS units,
       CAST(sum(CASE WHEN price < regular THEN salesUnits ELSE 0 END) AS BIGINT) AS reducedUnits,
       sum(greatest(regular - price, 0) * salesUnits) AS markdown, sum(netSales) AS netSales
FROM sold JOIN regular USING (productId) GROUP BY ALL
