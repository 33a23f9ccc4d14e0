SELECT productid AS productId, division, gender, category FROM products
