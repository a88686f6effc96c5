-- Key values held by two or more distinct rows or list elements.
WITH
fo AS (SELECT DISTINCT * FROM furniture_orders),
frames AS (
  SELECT 'code_lists' AS table_name, concat_ws('|', list_name, CAST(code_id AS VARCHAR)) AS k FROM (SELECT DISTINCT * FROM code_lists)
  UNION ALL SELECT 'staff_members', CAST(employee_id AS VARCHAR) FROM (SELECT DISTINCT * FROM staff_members)
  UNION ALL SELECT 'customer_accounts', CAST(client_id AS VARCHAR) FROM (SELECT DISTINCT * FROM customer_accounts)
  UNION ALL SELECT 'furniture_orders', CAST(order_id AS VARCHAR) FROM fo
  UNION ALL SELECT 'order_lines', CAST(item_id AS VARCHAR) FROM (SELECT DISTINCT * FROM order_lines)
  UNION ALL SELECT 'status_history', CAST(row_id AS VARCHAR) FROM (SELECT DISTINCT * FROM status_history)
  UNION ALL SELECT 'product_master', CAST(product_id AS VARCHAR) FROM (SELECT DISTINCT * FROM product_master)
  UNION ALL SELECT 'part_master', CAST(part_id AS VARCHAR) FROM (SELECT DISTINCT * FROM part_master)
  UNION ALL SELECT 'supplier_offers', CAST(offer_id AS VARCHAR) FROM (SELECT DISTINCT * FROM supplier_offers)
  UNION ALL SELECT 'part_purchases', CAST(order_part_id AS VARCHAR) FROM (SELECT DISTINCT * FROM part_purchases)
  UNION ALL SELECT 'production_runs', CAST(production_id AS VARCHAR) FROM (SELECT DISTINCT * FROM production_runs)
  UNION ALL SELECT 'change_requests', CAST(request_id AS VARCHAR) FROM (SELECT DISTINCT * FROM change_requests)
  UNION ALL SELECT 'staff_members.leaves', concat_ws('|', CAST(employee_id AS VARCHAR), strftime(start_date, '%Y-%m-%d')) FROM (
      SELECT DISTINCT s.employee_id, u.l.start_date AS start_date, u.l.end_date AS end_date, u.l.reason AS reason FROM staff_members s, unnest(s.leaves) AS u(l))
  UNION ALL SELECT 'furniture_orders.payments', CAST(payment_id AS VARCHAR) FROM (
      SELECT DISTINCT f.order_id, u.p.payment_id AS payment_id, u.p.amount AS amount, u.p.payment_date AS payment_date FROM fo f, unnest(f.payments) AS u(p))
  UNION ALL SELECT 'product_master.recipe', concat_ws('|', CAST(product_id AS VARCHAR), CAST(part_id AS VARCHAR)) FROM (
      SELECT DISTINCT p.product_id, u.r.part_id AS part_id, u.r.quantity_needed AS q FROM product_master p, unnest(p.recipe) AS u(r))
  UNION ALL SELECT 'product_master.vat_periods', concat_ws('|', CAST(product_id AS VARCHAR), CAST(vat_id AS VARCHAR), strftime(start_date, '%Y-%m-%d')) FROM (
      SELECT DISTINCT p.product_id, u.v.vat_id AS vat_id, u.v.start_date AS start_date, u.v.end_date AS end_date FROM product_master p, unnest(p.vat_periods) AS u(v))
  UNION ALL SELECT 'production_runs.crew', concat_ws('|', CAST(production_id AS VARCHAR), CAST(employee_id AS VARCHAR)) FROM (
      SELECT DISTINCT r.production_id, u.c.employee_id AS employee_id, u.c.hours_logged AS h FROM production_runs r, unnest(r.crew) AS u(c)))
SELECT table_name, k AS key_text, count(*) AS rows FROM frames GROUP BY table_name, k HAVING count(*) > 1
