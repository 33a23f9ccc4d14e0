SELECT DISTINCT productid AS productId, division, gender, category
FROM products
WHERE productid IS NOT NULL
  AND productid NOT IN (SELECT productId FROM sale_records WHERE productId IS NOT NULL)
