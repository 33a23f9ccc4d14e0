-- Open units are numbered from the oldest up. A day's sales take the numbers above
-- the stock of the day before; a number is free again once the stock falls below it.
WITH s AS (
  SELECT DISTINCT saleId, netSales, salesUnits, storeId, dateId, productId FROM sale_records
  WHERE storeId IS NOT NULL AND productId IS NOT NULL AND dateId IS NOT NULL AND salesUnits IS NOT NULL
), d AS (
  SELECT storeId, productId, dateId, sum(greatest(salesUnits, 0)) AS sold, sum(greatest(-salesUnits, 0)) AS returned,
         sum(CASE WHEN salesUnits < 0 AND netSales IS NOT NULL AND NOT isnan(netSales) THEN -netSales ELSE 0 END) AS refund
  FROM s GROUP BY ALL
), r AS (
  SELECT *, sum(sold - returned) OVER w AS net FROM d WINDOW w AS (PARTITION BY storeId, productId ORDER BY dateId)
), h AS (
  SELECT *, net - least(0, min(net) OVER w) AS stock FROM r WINDOW w AS (PARTITION BY storeId, productId ORDER BY dateId)
), l AS (
  SELECT *, coalesce(lag(stock) OVER w, 0) AS floor FROM h WINDOW w AS (PARTITION BY storeId, productId ORDER BY dateId)
), pairs AS (
  SELECT b.storeId, b.productId, b.dateId AS returnDateId, a.dateId AS soldDateId, b.refund, b.returned,
         least(a.floor + a.sold, coalesce(min(b.stock) OVER w, a.floor + a.sold)) - greatest(a.floor, b.stock) AS units
  FROM l a JOIN l b ON a.storeId = b.storeId AND a.productId = b.productId AND a.dateId <= b.dateId
  WHERE a.sold > 0
  WINDOW w AS (PARTITION BY a.storeId, a.productId, a.dateId ORDER BY b.dateId ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), matched AS (
  SELECT * FROM pairs WHERE units > 0
), unmatched AS (
  SELECT d.storeId, d.productId, d.dateId, NULL, d.refund, d.returned, any_value(d.returned) - coalesce(sum(m.units), 0) AS units
  FROM d LEFT JOIN matched m ON m.storeId = d.storeId AND m.productId = d.productId AND m.returnDateId = d.dateId
  WHERE d.returned > 0 GROUP BY d.storeId, d.productId, d.dateId, d.refund, d.returned
)
SELECT storeId, productId, returnDateId, soldDateId, CAST(units AS BIGINT) AS units, CAST(refund * units / returned AS DOUBLE) AS refund
FROM (SELECT * FROM matched UNION ALL SELECT * FROM unmatched WHERE units > 0)
