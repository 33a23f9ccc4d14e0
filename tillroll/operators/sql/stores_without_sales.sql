SELECT DISTINCT storeid AS storeId, channel, country
FROM stores
WHERE storeid IS NOT NULL
  AND storeid NOT IN (
    SELECT storeId FROM sale_records
    WHERE storeId IS NOT NULL
      AND dateId IN (SELECT datekey FROM calendar_days WHERE datecalendaryear = {year} AND datekey IS NOT NULL)
  )
