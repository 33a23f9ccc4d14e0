, counts AS (
  SELECT 'productId' AS key_column, productId AS key_value, count(*) AS rows
  FROM sale_records WHERE productId IS NOT NULL GROUP BY productId
  UNION ALL
  SELECT 'storeId', CAST(storeId AS VARCHAR), count(*)
  FROM sale_records WHERE storeId IS NOT NULL GROUP BY storeId
), ranked AS (
  SELECT *, CAST(rank() OVER (PARTITION BY key_column ORDER BY rows DESC) AS INTEGER) AS rank FROM counts
)
SELECT key_column, key_value, rank, rows, rows / (SELECT count(*) FROM sale_records) AS share
FROM ranked WHERE rank <= 20
