-- Pairs of products in the same orders, with their lift.
WITH held AS (SELECT DISTINCT order_id, product_id FROM order_lines),
n AS (SELECT product_id, count(*) AS orders FROM held GROUP BY 1)
SELECT a.product_id, b.product_id, count(*), any_value(na.orders), any_value(nb.orders),
       count(*) * CAST((SELECT count(DISTINCT order_id) FROM held) AS DOUBLE) / (CAST(any_value(na.orders) AS DOUBLE) * any_value(nb.orders))
FROM held a JOIN held b ON a.order_id = b.order_id AND a.product_id < b.product_id
JOIN n na ON na.product_id = a.product_id JOIN n nb ON nb.product_id = b.product_id
GROUP BY 1, 2 HAVING count(*) >= ${min_orders}
