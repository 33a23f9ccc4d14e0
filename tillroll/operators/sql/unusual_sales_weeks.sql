, weeks AS (
  SELECT isoYear, weekNumber FROM (
    SELECT DISTINCT date, CAST(isoyear(date) AS INTEGER) AS isoYear, CAST(weekofyear(date) AS INTEGER) AS weekNumber FROM days
  ) GROUP BY ALL HAVING count(*) = 7
), sums AS (
  SELECT division, channel, isoYear, weekNumber, sum(CASE WHEN isnan(netSales) THEN 0 ELSE coalesce(netSales, 0) END) AS net
  FROM mart SEMI JOIN weeks USING (isoYear, weekNumber) GROUP BY ALL
), weekly AS (
  SELECT k.division, k.channel, w.isoYear, w.weekNumber, coalesce(s.net, 0.0) AS net
  FROM (SELECT DISTINCT division, channel FROM sums) k CROSS JOIN weeks w
  LEFT JOIN sums s ON s.division IS NOT DISTINCT FROM k.division AND s.channel IS NOT DISTINCT FROM k.channel
                  AND s.isoYear = w.isoYear AND s.weekNumber = w.weekNumber
), levels AS (
  SELECT *, median(net) OVER (PARTITION BY division, channel, isoYear) AS level FROM weekly
), expected AS (
  SELECT a.division, a.channel, a.isoYear, a.weekNumber, a.net, a.level * median(b.net / b.level) AS expected
  FROM levels a JOIN levels b ON a.division IS NOT DISTINCT FROM b.division AND a.channel IS NOT DISTINCT FROM b.channel
                             AND abs(a.weekNumber - b.weekNumber) <= 1
  WHERE a.level > 0 AND b.level > 0
  GROUP BY a.division, a.channel, a.isoYear, a.weekNumber, a.net, a.level
), spreads AS (
  SELECT *, median(abs(net - expected)) OVER (PARTITION BY division, channel) AS spread FROM expected
)
SELECT division, channel, isoYear, weekNumber, net AS netSales, expected, (net - expected) / spread AS score
FROM spreads WHERE spread >= 0.005 AND abs(net - expected) > 6 * spread
