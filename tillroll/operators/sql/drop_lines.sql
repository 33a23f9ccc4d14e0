-- Shared prefix for drop files: data lines split into fields (commas inside
-- double quotes do not split), quotes removed, parsed strictly, and the reason
-- a line is malformed (NULL when well-formed).
WITH anchor AS (
  SELECT min(datekey) AS a FROM calendar_days
), split AS (
  SELECT file_name, line_no, arrived_at, line,
         list_transform(regexp_extract_all(line || ',', '("[^"]*"|[^,]*),', 1),
                        lambda x: regexp_replace(x, '^"(.*)"$', '\1')) AS f
  FROM sales_drops
  WHERE line_no <> 1 AND line <> ''
), typed AS (
  SELECT *,
    CASE WHEN f[1] ~ '^[+-]?[0-9]+$' THEN TRY_CAST(f[1] AS BIGINT) END AS saleId,
    CASE WHEN f[2] ~ '^\s*[+-]?(NaN|Inf|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$'
         THEN TRY_CAST(trim(f[2]) AS DOUBLE) END AS netSales,
    CASE WHEN f[3] ~ '^[+-]?[0-9]+$' THEN TRY_CAST(f[3] AS INTEGER) END AS salesUnits,
    CASE WHEN f[4] ~ '^[+-]?[0-9]+$' THEN TRY_CAST(f[4] AS BIGINT) END AS storeId,
    CASE WHEN f[5] ~ '^[+-]?[0-9]+$' THEN TRY_CAST(f[5] AS BIGINT) END AS dateId,
    CASE WHEN len(f) >= 6 AND f[6] <> '' THEN f[6] END AS productId
  FROM split
), checked AS (
  SELECT *,
    CASE WHEN len(f) <> 6 THEN 'field_count'
         WHEN (f[1] <> '' AND saleId IS NULL) OR (f[2] <> '' AND netSales IS NULL)
           OR (f[3] <> '' AND salesUnits IS NULL) OR (f[4] <> '' AND storeId IS NULL)
           OR (f[5] <> '' AND dateId IS NULL) THEN 'bad_value' END AS reason
  FROM typed
), winners AS (
  SELECT saleId, arg_max((netSales, salesUnits, storeId, dateId, productId),
                         (arrived_at, file_name, line_no)) AS v
  FROM checked WHERE reason IS NULL AND saleId IS NOT NULL
  GROUP BY saleId
), merged AS (
  SELECT * FROM sale_records WHERE saleId IS NULL OR saleId NOT IN (SELECT saleId FROM winners)
  UNION ALL
  SELECT saleId, v[1], v[2], v[3], v[4], v[5] FROM winners
)
