SELECT datekey AS dateId,
       DATE '{year}-01-01' + CAST(datekey - (SELECT a FROM anchor) AS INTEGER) AS date
FROM calendar_days
