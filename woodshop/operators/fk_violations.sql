-- Reference values pointing to nothing, per referencing column.
WITH fo AS (SELECT DISTINCT * FROM furniture_orders),
ol AS (SELECT DISTINCT * FROM order_lines),
sh AS (SELECT DISTINCT * FROM status_history),
pp AS (SELECT DISTINCT * FROM part_purchases),
codes AS (SELECT list_name, CAST(code_id AS BIGINT) AS id FROM code_lists),
rec AS (SELECT DISTINCT p.product_id, u.r.part_id AS part_id, u.r.quantity_needed AS q FROM product_master p, unnest(p.recipe) AS u(r)),
vp AS (SELECT DISTINCT p.product_id, u.v.vat_id AS vat_id, u.v.start_date AS s, u.v.end_date AS e FROM product_master p, unnest(p.vat_periods) AS u(v)),
crew AS (SELECT DISTINCT r.production_id, u.c.employee_id AS employee_id, u.c.hours_logged AS h FROM production_runs r, unnest(r.crew) AS u(c)),
refs AS (
  SELECT 'furniture_orders' AS t, 'client_id' AS c, client_id AS v FROM fo WHERE client_id IS NOT NULL AND client_id NOT IN (SELECT client_id FROM customer_accounts WHERE client_id IS NOT NULL)
  UNION ALL SELECT 'furniture_orders', 'shipper_id', shipper_id FROM fo WHERE shipper_id IS NOT NULL AND shipper_id NOT IN (SELECT id FROM codes WHERE list_name = 'shipper')
  UNION ALL SELECT 'furniture_orders', 'supervisor_id', supervisor_id FROM fo WHERE supervisor_id IS NOT NULL AND supervisor_id NOT IN (SELECT employee_id FROM staff_members WHERE employee_id IS NOT NULL)
  UNION ALL SELECT 'order_lines', 'order_id', order_id FROM ol WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM furniture_orders WHERE order_id IS NOT NULL)
  UNION ALL SELECT 'order_lines', 'product_id', product_id FROM ol WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM product_master WHERE product_id IS NOT NULL)
  UNION ALL SELECT 'status_history', 'subject_id', subject_id FROM sh WHERE track = 'order' AND subject_id IS NOT NULL AND subject_id NOT IN (SELECT order_id FROM furniture_orders WHERE order_id IS NOT NULL)
  UNION ALL SELECT 'status_history', 'subject_id', subject_id FROM sh WHERE track = 'production' AND subject_id IS NOT NULL AND subject_id NOT IN (SELECT production_id FROM production_runs WHERE production_id IS NOT NULL)
  UNION ALL SELECT 'status_history', 'status_id', status_id FROM sh WHERE track = 'order' AND status_id IS NOT NULL AND status_id NOT IN (SELECT id FROM codes WHERE list_name = 'order_status')
  UNION ALL SELECT 'status_history', 'status_id', status_id FROM sh WHERE track = 'production' AND status_id IS NOT NULL AND status_id NOT IN (SELECT id FROM codes WHERE list_name = 'production_status')
  UNION ALL SELECT 'staff_members', 'supervisor_id', supervisor_id FROM staff_members WHERE supervisor_id IS NOT NULL AND supervisor_id NOT IN (SELECT employee_id FROM staff_members WHERE employee_id IS NOT NULL)
  UNION ALL SELECT 'staff_members', 'role_id', role_id FROM staff_members WHERE role_id IS NOT NULL AND role_id NOT IN (SELECT id FROM codes WHERE list_name = 'role')
  UNION ALL SELECT 'product_master', 'category_id', category_id FROM product_master WHERE category_id IS NOT NULL AND category_id NOT IN (SELECT id FROM codes WHERE list_name = 'product_category')
  UNION ALL SELECT 'product_master', 'recipe.part_id', part_id FROM rec WHERE part_id IS NOT NULL AND part_id NOT IN (SELECT part_id FROM part_master WHERE part_id IS NOT NULL)
  UNION ALL SELECT 'product_master', 'vat_periods.vat_id', vat_id FROM vp WHERE vat_id IS NOT NULL AND vat_id NOT IN (SELECT id FROM codes WHERE list_name = 'vat')
  UNION ALL SELECT 'part_master', 'category_id', category_id FROM part_master WHERE category_id IS NOT NULL AND category_id NOT IN (SELECT id FROM codes WHERE list_name = 'part_category')
  UNION ALL SELECT 'supplier_offers', 'supplier_id', supplier_id FROM supplier_offers WHERE supplier_id IS NOT NULL AND supplier_id NOT IN (SELECT id FROM codes WHERE list_name = 'supplier')
  UNION ALL SELECT 'supplier_offers', 'part_id', part_id FROM supplier_offers WHERE part_id IS NOT NULL AND part_id NOT IN (SELECT part_id FROM part_master WHERE part_id IS NOT NULL)
  UNION ALL SELECT 'part_purchases', 'offer_id', offer_id FROM pp WHERE offer_id IS NOT NULL AND offer_id NOT IN (SELECT offer_id FROM supplier_offers WHERE offer_id IS NOT NULL)
  UNION ALL SELECT 'production_runs', 'product_id', product_id FROM production_runs WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM product_master WHERE product_id IS NOT NULL)
  UNION ALL SELECT 'production_runs', 'work_place_id', work_place_id FROM production_runs WHERE work_place_id IS NOT NULL AND work_place_id NOT IN (SELECT id FROM codes WHERE list_name = 'work_place')
  UNION ALL SELECT 'production_runs', 'supervisor_id', supervisor_id FROM production_runs WHERE supervisor_id IS NOT NULL AND supervisor_id NOT IN (SELECT employee_id FROM staff_members WHERE employee_id IS NOT NULL)
  UNION ALL SELECT 'production_runs', 'crew.employee_id', employee_id FROM crew WHERE employee_id IS NOT NULL AND employee_id NOT IN (SELECT employee_id FROM staff_members WHERE employee_id IS NOT NULL))
SELECT t AS table_name, c AS column_name, CAST(v AS BIGINT) AS missing_value, count(*) AS rows FROM refs GROUP BY t, c, v
