SELECT division, category, count(*) AS n, median(netSales) AS median
FROM matched
WHERE netSales IS NOT NULL AND NOT isnan(netSales)
GROUP BY ALL
