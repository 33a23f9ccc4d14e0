-- Shared prefix: the sales mart.
WITH days AS (
  SELECT DISTINCT datekey, DATE '2018-01-01' + CAST(datekey - (SELECT min(datekey) FROM calendar_days) AS INTEGER) AS date
  FROM calendar_days WHERE datekey IS NOT NULL
), p AS (
  SELECT productid,
         nullif(upper(regexp_replace(division, '^\s+|\s+$', '', 'g')), '') AS division,
         nullif(upper(regexp_replace(gender, '^\s+|\s+$', '', 'g')), '') AS gender,
         nullif(upper(regexp_replace(category, '^\s+|\s+$', '', 'g')), '') AS category
  FROM products WHERE productid IS NOT NULL
), t AS (
  SELECT storeid,
         nullif(upper(regexp_replace(channel, '^\s+|\s+$', '', 'g')), '') AS channel,
         nullif(upper(regexp_replace(country, '^\s+|\s+$', '', 'g')), '') AS country
  FROM stores WHERE storeid IS NOT NULL
), p1 AS (
  SELECT productid, CASE WHEN count(DISTINCT division) = 1 THEN any_value(division) END AS division,
         CASE WHEN count(DISTINCT gender) = 1 THEN any_value(gender) END AS gender,
         CASE WHEN count(DISTINCT category) = 1 THEN any_value(category) END AS category
  FROM p GROUP BY productid
), t1 AS (
  SELECT storeid, CASE WHEN count(DISTINCT channel) = 1 THEN any_value(channel) END AS channel,
         CASE WHEN count(DISTINCT country) = 1 THEN any_value(country) END AS country
  FROM t GROUP BY storeid
), mart AS (
SELECT s.saleId, s.netSales, s.salesUnits, s.storeId, s.dateId, s.productId, d.date,
       CAST(isoyear(d.date) AS INTEGER) AS isoYear, CAST(weekofyear(d.date) AS INTEGER) AS weekNumber,
       p1.division, p1.gender, p1.category, t1.channel, t1.country
FROM (SELECT DISTINCT saleId, netSales, salesUnits, storeId, dateId, productId FROM sale_records) s
LEFT JOIN days d ON d.datekey = s.dateId
LEFT JOIN p1 ON p1.productid = s.productId
LEFT JOIN t1 ON t1.storeid = s.storeId
)
