SELECT division, gender, category, channel, datecalendaryear, weekNumber,
       sum(net0) AS totalNetSales, CAST(sum(units0) AS BIGINT) AS totalSalesUnits
FROM matched
GROUP BY ALL
