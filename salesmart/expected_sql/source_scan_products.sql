SELECT ProductID, Name FROM products
