, per_channel AS (
  SELECT channel, datecalendaryear, weekNumber, sum(totalNetSales) AS netSales
  FROM report GROUP BY ALL
)
SELECT channel, datecalendaryear, weekNumber, netSales,
       CASE WHEN sum(netSales) OVER (PARTITION BY datecalendaryear, weekNumber) = 0 THEN NULL
            ELSE netSales / sum(netSales) OVER (PARTITION BY datecalendaryear, weekNumber) END AS share
FROM per_channel
