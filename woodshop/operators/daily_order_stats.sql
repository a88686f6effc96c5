-- Per order day: orders placed and their value, orders completed and the completed orders' value.
WITH ol AS (SELECT DISTINCT * FROM order_lines),
fo AS (SELECT order_id, order_date, order_discount FROM (SELECT DISTINCT * FROM furniture_orders)),
sh AS (SELECT DISTINCT * FROM status_history),
lv AS (SELECT fo.order_id, CAST(fo.order_date AS DATE) AS d, ol.quantity * ol.unit_price * (1 - COALESCE(fo.order_discount, 0)) AS v
       FROM ol JOIN fo ON fo.order_id = ol.order_id),
placed AS (SELECT d, count(DISTINCT order_id) AS n, sum(v) AS s FROM lv GROUP BY d),
done AS (SELECT subject_id, CAST(end_date AS DATE) AS d FROM sh WHERE track = 'order' AND status_id = 5 AND end_date IS NOT NULL),
comp AS (SELECT d, count(DISTINCT subject_id) AS n FROM done GROUP BY d),
compv AS (SELECT done.d, sum(lv.v) AS s FROM done JOIN lv ON lv.order_id = done.subject_id GROUP BY done.d)
SELECT placed.d AS report_date, placed.n AS total_orders_placed,
       CAST(round(placed.s, 2) AS DECIMAL(18,2)) AS value_placed_today,
       COALESCE(comp.n, 0) AS orders_completed_today,
       CAST(round(compv.s, 2) AS DECIMAL(18,2)) AS value_completed_today
FROM placed LEFT JOIN comp ON comp.d = placed.d LEFT JOIN compv ON compv.d = placed.d
