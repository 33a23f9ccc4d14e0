SELECT channel, datecalendaryear, weekNumber, count(DISTINCT productId) AS products
FROM matched GROUP BY ALL
