SELECT division, gender, category, channel, datecalendaryear, weekNumber,
       CAST(sum(salesUnits) AS BIGINT) AS units, sum(netSales) AS netSales,
       sum(netSales) / sum(salesUnits) AS avgPrice
FROM matched
WHERE salesUnits > 0 AND netSales IS NOT NULL AND NOT isnan(netSales)
GROUP BY ALL
