, vals AS (
  SELECT 'division' AS attribute, division AS value, count(*) AS rows FROM products WHERE division IS NOT NULL GROUP BY 2
  UNION ALL SELECT 'gender', gender, count(*) FROM products WHERE gender IS NOT NULL GROUP BY 2
  UNION ALL SELECT 'category', category, count(*) FROM products WHERE category IS NOT NULL GROUP BY 2
  UNION ALL SELECT 'channel', channel, count(*) FROM stores WHERE channel IS NOT NULL GROUP BY 2
  UNION ALL SELECT 'country', country, count(*) FROM stores WHERE country IS NOT NULL GROUP BY 2
), normed AS (
  SELECT *, upper(regexp_replace(value, '^\s+|\s+$', '', 'g')) AS normalized FROM vals
)
SELECT attribute, normalized, value, rows
FROM normed
WHERE (attribute, normalized) IN (
  SELECT (attribute, normalized) FROM normed GROUP BY attribute, normalized HAVING count(*) >= 2
)
