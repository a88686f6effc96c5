-- Units, revenue and distinct orders per category and week of ${year} (weeks start on Sunday, week 1 holds 1 January).
WITH ol AS (SELECT DISTINCT * FROM order_lines),
fo AS (SELECT order_id, order_date, order_discount FROM (SELECT DISTINCT * FROM furniture_orders))
SELECT CAST(p.category_id AS BIGINT) AS group_id, k.code_name AS group_name,
       CAST(year(fo.order_date) AS INT) AS report_year, CAST(NULL AS INT) AS report_month,
       CAST((dayofyear(fo.order_date) + dayofweek(date_trunc('year', fo.order_date)) - 1) // 7 + 1 AS INT) AS report_week,
       CAST(sum(ol.quantity) AS BIGINT) AS total_units_sold,
       CAST(round(sum(ol.quantity * ol.unit_price * (1 - COALESCE(fo.order_discount, 0))), 2) AS DECIMAL(18,2)) AS total_revenue,
       count(DISTINCT ol.order_id) AS number_of_orders
FROM ol JOIN fo ON fo.order_id = ol.order_id
JOIN product_master p ON p.product_id = ol.product_id
JOIN code_lists k ON k.list_name = 'product_category' AND k.code_id = p.category_id
WHERE year(fo.order_date) = ${year}
GROUP BY ALL
