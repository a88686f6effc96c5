-- Rows breaking a declared value check (a null value passes), with the key of the row and the checked column.
WITH
ca AS (SELECT DISTINCT * FROM customer_accounts),
sm AS (SELECT DISTINCT * FROM staff_members),
lv AS (SELECT DISTINCT s.employee_id, u.l.start_date AS start_date, u.l.end_date AS end_date, u.l.reason AS reason
       FROM staff_members s, unnest(s.leaves) AS u(l)),
pm AS (SELECT DISTINCT * FROM part_master),
pr AS (SELECT DISTINCT * FROM product_master),
rec AS (SELECT DISTINCT p.product_id, u.r.part_id AS part_id, u.r.quantity_needed AS quantity_needed
        FROM product_master p, unnest(p.recipe) AS u(r)),
vp AS (SELECT DISTINCT p.product_id, u.v.vat_id AS vat_id, u.v.start_date AS start_date, u.v.end_date AS end_date
       FROM product_master p, unnest(p.vat_periods) AS u(v)),
ol AS (SELECT DISTINCT * FROM order_lines),
pp AS (SELECT DISTINCT * FROM part_purchases),
sh AS (SELECT DISTINCT * FROM status_history),
fo AS (SELECT DISTINCT * FROM furniture_orders),
pay AS (SELECT DISTINCT f.order_id, u.p.payment_id AS payment_id, u.p.amount AS amount, u.p.payment_date AS payment_date
        FROM furniture_orders f, unnest(f.payments) AS u(p)),
runs AS (SELECT DISTINCT * FROM production_runs),
crew AS (SELECT DISTINCT r.production_id, u.c.employee_id AS employee_id, u.c.hours_logged AS hours_logged
         FROM production_runs r, unnest(r.crew) AS u(c)),
so AS (SELECT DISTINCT * FROM supplier_offers),
cl AS (SELECT DISTINCT * FROM code_lists),
bad AS (
  SELECT 'customer_accounts' AS t, CAST(client_id AS VARCHAR) AS k, 'email' AS c FROM ca WHERE NOT regexp_full_match(email, '(?s).+@.+\..+')
  UNION ALL SELECT 'customer_accounts', CAST(client_id AS VARCHAR), 'phone' FROM ca
    WHERE NOT (regexp_full_match(phone, '[0-9]+') OR (regexp_matches(phone, '^\+[0-9]') AND regexp_full_match(substr(phone, 2, 12), '[0-9]*')))
  UNION ALL SELECT 'staff_members', CAST(employee_id AS VARCHAR), 'email' FROM sm WHERE NOT regexp_full_match(email, '(?s).+@.+\..+')
  UNION ALL SELECT 'staff_members', CAST(employee_id AS VARCHAR), 'phone' FROM sm
    WHERE NOT (regexp_full_match(phone, '[0-9]+') OR (regexp_matches(phone, '^\+[0-9]') AND regexp_full_match(substr(phone, 2, 12), '[0-9]*')))
  UNION ALL SELECT 'staff_members', CAST(employee_id AS VARCHAR), 'base_salary' FROM sm WHERE base_salary < 0
  UNION ALL SELECT 'code_lists', list_name || '|' || CAST(code_id AS VARCHAR), 'detail' FROM cl
    WHERE list_name = 'supplier' AND NOT regexp_full_match(detail, '(?s).+@.+\..+')
  UNION ALL SELECT 'code_lists', list_name || '|' || CAST(code_id AS VARCHAR), 'rate' FROM cl WHERE list_name = 'vat' AND NOT (rate >= 0 AND rate <= 1)
  UNION ALL SELECT 'staff_members.leaves', CAST(employee_id AS VARCHAR) || '|' || strftime(start_date, '%Y-%m-%d'), 'end_date' FROM lv WHERE end_date < start_date
  UNION ALL SELECT 'part_master', CAST(part_id AS VARCHAR), 'available_units' FROM pm WHERE stock.available_units < 0
  UNION ALL SELECT 'part_master', CAST(part_id AS VARCHAR), 'min_units' FROM pm WHERE stock.min_units < 0
  UNION ALL SELECT 'part_master', CAST(part_id AS VARCHAR), 'unit_space_needed' FROM pm WHERE unit_space_needed <= 0
  UNION ALL SELECT 'product_master', CAST(product_id AS VARCHAR), 'available_units' FROM pr WHERE stock.available_units < 0
  UNION ALL SELECT 'product_master', CAST(product_id AS VARCHAR), 'min_units' FROM pr WHERE stock.min_units < 0
  UNION ALL SELECT 'product_master', CAST(product_id AS VARCHAR), 'unit_space_needed' FROM pr WHERE unit_space_needed < 0
  UNION ALL SELECT 'product_master', CAST(product_id AS VARCHAR), 'needed_hours' FROM pr WHERE needed_hours < 0
  UNION ALL SELECT 'product_master', CAST(product_id AS VARCHAR), 'base_price' FROM pr WHERE base_price < 0
  UNION ALL SELECT 'product_master.recipe', CAST(product_id AS VARCHAR) || '|' || CAST(part_id AS VARCHAR), 'quantity_needed' FROM rec WHERE quantity_needed <= 0
  UNION ALL SELECT 'product_master.vat_periods', CAST(product_id AS VARCHAR) || '|' || CAST(vat_id AS VARCHAR) || '|' || strftime(start_date, '%Y-%m-%d'), 'end_date'
    FROM vp WHERE end_date < start_date
  UNION ALL SELECT 'order_lines', CAST(item_id AS VARCHAR), 'quantity' FROM ol WHERE quantity <= 0
  UNION ALL SELECT 'order_lines', CAST(item_id AS VARCHAR), 'unit_price' FROM ol WHERE unit_price < 0
  UNION ALL SELECT 'part_purchases', CAST(order_part_id AS VARCHAR), 'order_delivered' FROM pp WHERE order_delivered < order_date
  UNION ALL SELECT 'part_purchases', CAST(order_part_id AS VARCHAR), 'pack_quantity' FROM pp WHERE pack_quantity <= 0
  UNION ALL SELECT 'status_history', CAST(row_id AS VARCHAR), 'planned_end_date' FROM sh WHERE planned_end_date < start_date
  UNION ALL SELECT 'furniture_orders', CAST(order_id AS VARCHAR), 'order_discount' FROM fo WHERE NOT (order_discount >= 0 AND order_discount <= 1)
  UNION ALL SELECT 'furniture_orders.payments', CAST(payment_id AS VARCHAR), 'amount' FROM pay WHERE amount < 0
  UNION ALL SELECT 'production_runs', CAST(production_id AS VARCHAR), 'quantity' FROM runs WHERE quantity <= 0
  UNION ALL SELECT 'production_runs.crew', CAST(production_id AS VARCHAR) || '|' || CAST(employee_id AS VARCHAR), 'hours_logged' FROM crew WHERE hours_logged < 0
  UNION ALL SELECT 'supplier_offers', CAST(offer_id AS VARCHAR), 'price' FROM so WHERE price < 0
  UNION ALL SELECT 'supplier_offers', CAST(offer_id AS VARCHAR), 'delivery_days' FROM so WHERE delivery_days < 0
  UNION ALL SELECT 'supplier_offers', CAST(offer_id AS VARCHAR), 'pack_size' FROM so WHERE pack_size <= 0)
SELECT DISTINCT t AS table_name, k AS key_text, c AS column_name FROM bad
