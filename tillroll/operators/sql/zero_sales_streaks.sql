, empty AS (
  SELECT division, gender, category, channel, datecalendaryear, weekNumber,
         weekNumber - row_number() OVER (
           PARTITION BY division, gender, category, channel, datecalendaryear ORDER BY weekNumber) AS island
  FROM report
  WHERE totalSalesUnits = 0 AND totalNetSales = 0
), runs AS (
  SELECT division, gender, category, channel, datecalendaryear,
         count(*) AS len, min(weekNumber) AS start
  FROM empty GROUP BY division, gender, category, channel, datecalendaryear, island
), best AS (
  SELECT division, gender, category, channel, datecalendaryear,
         max(len) AS longestRun, arg_min(start, (-len, start)) AS firstWeek
  FROM runs GROUP BY ALL
), series AS (
  SELECT DISTINCT division, gender, category, channel, datecalendaryear FROM report
)
SELECT s.division, s.gender, s.category, s.channel, s.datecalendaryear,
       CAST(coalesce(b.longestRun, 0) AS INTEGER) AS longestRun, CAST(b.firstWeek AS INTEGER) AS firstWeek
FROM series s
LEFT JOIN best b
  ON b.division IS NOT DISTINCT FROM s.division AND b.gender IS NOT DISTINCT FROM s.gender
 AND b.category IS NOT DISTINCT FROM s.category AND b.channel IS NOT DISTINCT FROM s.channel
 AND b.datecalendaryear = s.datecalendaryear
