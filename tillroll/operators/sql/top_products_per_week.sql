, per_product AS (
  SELECT datecalendaryear, weekNumber, productId, sum(net0) AS netSales, CAST(sum(units0) AS BIGINT) AS units
  FROM matched GROUP BY ALL
), ranked AS (
  SELECT *, CAST(rank() OVER (PARTITION BY datecalendaryear, weekNumber ORDER BY netSales DESC) AS INTEGER) AS rank
  FROM per_product
)
SELECT datecalendaryear, weekNumber, rank, productId, netSales, units FROM ranked WHERE rank <= 10
