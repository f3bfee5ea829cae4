-- Both factor tables as one table of (side, id, features).
SELECT 'user' AS side, user_id AS id, features FROM user_factors
UNION ALL
SELECT 'item' AS side, item_id AS id, features FROM item_factors
