WITH flagged AS (
  SELECT s.*,
    CASE
      WHEN s.storeId IS NULL OR s.dateId IS NULL OR s.productId IS NULL THEN 'null_key'
      WHEN s.storeId NOT IN (SELECT storeid FROM stores WHERE storeid IS NOT NULL) THEN 'unknown_store'
      WHEN s.productId NOT IN (SELECT productid FROM products WHERE productid IS NOT NULL) THEN 'unknown_product'
      WHEN s.dateId NOT IN (SELECT datekey FROM calendar_days WHERE datekey IS NOT NULL) THEN 'unknown_day'
      WHEN s.netSales IS NULL OR isnan(s.netSales) OR s.salesUnits IS NULL THEN 'bad_measure'
    END AS reason
  FROM sale_records s
)
SELECT saleId, netSales, salesUnits, storeId, dateId, productId, reason
FROM flagged WHERE reason IS NOT NULL
