-- Units of stock and open productions that each waiting order gets, one product unit range against another.
WITH sh AS (SELECT DISTINCT * FROM status_history),
w AS (SELECT subject_id AS order_id FROM sh WHERE track = 'order' GROUP BY 1 HAVING arg_max(status_id, row_id) = 1),
d AS (SELECT *, sum(units) OVER (PARTITION BY product_id ORDER BY order_date, order_id) AS upto FROM (
        SELECT order_id, product_id, order_date, sum(quantity) AS units
        FROM (SELECT DISTINCT * FROM order_lines) JOIN (SELECT DISTINCT order_id, order_date FROM furniture_orders) USING (order_id)
        WHERE order_id IN (SELECT order_id FROM w) GROUP BY ALL HAVING sum(quantity) > 0)),
r AS (SELECT subject_id AS production_id, max(planned_end_date) AS ready FROM sh
      WHERE track = 'production' AND end_date IS NULL AND status_id IN (1, 2) GROUP BY 1),
s AS (SELECT *, sum(units) OVER (PARTITION BY product_id ORDER BY ready NULLS FIRST, production_id) AS upto FROM (
        SELECT product_id, greatest(COALESCE(stock.available_units, 0), 0) AS units, NULL::TIMESTAMP AS ready, -1 AS production_id FROM product_master
        UNION ALL SELECT product_id, greatest(quantity, 0), ready, production_id FROM production_runs JOIN r USING (production_id))),
g AS (SELECT d.order_id, d.product_id, s.ready, s.production_id, least(d.upto, s.upto) - greatest(d.upto - d.units, s.upto - s.units) AS n
      FROM d JOIN s ON s.product_id = d.product_id AND s.upto - s.units < d.upto AND d.upto - d.units < s.upto AND s.units > 0)
SELECT d.order_id, d.product_id, CAST(any_value(d.units) AS BIGINT), CAST(COALESCE(sum(n) FILTER (production_id = -1), 0) AS BIGINT) AS a,
       CAST(COALESCE(sum(n) FILTER (production_id >= 0), 0) AS BIGINT) AS b, CAST(any_value(d.units) - a - b AS BIGINT), max(g.ready)
FROM d LEFT JOIN g USING (order_id, product_id) GROUP BY d.order_id, d.product_id
