SELECT productId,
       DATE '2018-01-01' + CAST(min(dateId) - (SELECT a FROM anchor) AS INTEGER) AS firstDate,
       DATE '2018-01-01' + CAST(max(dateId) - (SELECT a FROM anchor) AS INTEGER) AS lastDate,
       count(*) AS saleRows
FROM sale_records
WHERE productId IS NOT NULL AND dateId IN (SELECT datekey FROM calendar_days WHERE datekey IS NOT NULL)
GROUP BY productId
