-- A frequent set grows by one later map at a time and carries the baskets that contain it.
WITH RECURSIVE items AS (
    SELECT DISTINCT dense_rank() OVER (ORDER BY user_id, date) AS basket, map_id
    FROM build_user_matches
),
sets AS (
    SELECT [map_id] AS map_ids, list(basket) AS baskets FROM items GROUP BY map_id
    UNION ALL
    SELECT list_append(map_ids, map_id), list(basket)
    FROM (SELECT map_ids, unnest(baskets) AS basket FROM sets)
    JOIN items USING (basket)
    WHERE map_id > map_ids[-1]
    GROUP BY map_ids, map_id
    HAVING count(*) >= 5 AND count(*) * 200 >= (SELECT max(basket) FROM items)
)
SELECT map_ids, len(baskets) AS basket_cnt, basket_cnt / (SELECT max(basket) FROM items) AS support
FROM sets
WHERE len(map_ids) > 1
