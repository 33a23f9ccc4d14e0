SELECT r.division, r.gender, r.category, r.channel, r.datecalendaryear, r.weekNumber,
       avg(p.totalNetSales) AS avgNet4, CAST(count(*) AS INTEGER) AS weeks
FROM report r
JOIN report p
  ON p.division IS NOT DISTINCT FROM r.division AND p.gender IS NOT DISTINCT FROM r.gender
 AND p.category IS NOT DISTINCT FROM r.category AND p.channel IS NOT DISTINCT FROM r.channel
 AND p.datecalendaryear = r.datecalendaryear
 AND p.weekNumber BETWEEN r.weekNumber - 3 AND r.weekNumber
GROUP BY ALL
