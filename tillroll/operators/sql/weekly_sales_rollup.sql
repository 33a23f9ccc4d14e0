SELECT division, gender, category, channel, datecalendaryear, weekNumber,
       CASE WHEN grouping(division) = 1 THEN 3 WHEN grouping(gender) = 1 THEN 2
            WHEN grouping(channel) = 1 THEN 1 ELSE 0 END AS level,
       sum(totalNetSales) AS totalNetSales, CAST(sum(totalSalesUnits) AS BIGINT) AS totalSalesUnits
FROM report
GROUP BY GROUPING SETS (
  (division, gender, category, channel, datecalendaryear, weekNumber),
  (division, gender, category, datecalendaryear, weekNumber),
  (division, datecalendaryear, weekNumber),
  (datecalendaryear, weekNumber)
)
