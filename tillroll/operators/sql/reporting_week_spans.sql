SELECT datecalendaryear, coalesce(weekNumber, 0) AS weekNumber, count(*) AS days,
       min(date) AS firstDate, max(date) AS lastDate, count(DISTINCT date) AS distinctDates
FROM reporting
GROUP BY ALL
