SELECT r.division, r.gender, r.category, r.channel, r.datecalendaryear, r.weekNumber,
       r.totalNetSales AS netSales, p.totalNetSales AS prevNetSales,
       r.totalNetSales - p.totalNetSales AS change
FROM report r
LEFT JOIN report p
  ON p.division IS NOT DISTINCT FROM r.division AND p.gender IS NOT DISTINCT FROM r.gender
 AND p.category IS NOT DISTINCT FROM r.category AND p.channel IS NOT DISTINCT FROM r.channel
 AND p.datecalendaryear = r.datecalendaryear AND p.weekNumber = r.weekNumber - 1
