, triples AS (
  SELECT datecalendaryear, weekNumber, division, gender, category, sum(totalNetSales) AS netSales
  FROM report GROUP BY ALL
), ranked AS (
  SELECT *, CAST(rank() OVER (PARTITION BY datecalendaryear, weekNumber ORDER BY netSales DESC) AS INTEGER) AS rank
  FROM triples
)
SELECT datecalendaryear, weekNumber, rank, division, gender, category, netSales
FROM ranked WHERE rank <= 5
