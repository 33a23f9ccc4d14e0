SELECT datekey AS dateId, datekey - (SELECT a FROM anchor) AS daysSinceStart FROM calendar_days
