-- Request intake: normalised action, accepted flag and quarantine reason per distinct request.
WITH r AS (SELECT DISTINCT request_id, requested_at, lower(trim(action)) AS a, trim(args) AS args FROM change_requests)
SELECT request_id, requested_at, a AS action, reason IS NULL AS accepted, reason
FROM (
  SELECT *, CASE
    WHEN a NOT IN ('deliver_part_order', 'adjust_part_stock', 'place_part_order', 'set_order_status', 'add_order_line', 'delete_order_line', 'confirm_order', 'upsert_order', 'upsert_payment', 'start_production', 'finish_production', 'upsert_production', 'set_crew', 'remove_crew', 'replace_crew', 'add_time_off', 'add_employee', 'update_employee', 'add_client', 'update_client', 'upsert_product', 'upsert_recipe', 'update_product_vat', 'add_part_type', 'upsert_supplier', 'upsert_supplier_offer', 'upsert_shipper', 'add_role', 'add_product_category', 'add_work_place') THEN 'unknown_action'
    WHEN args IS NULL OR NOT coalesce(json_valid(args), false) OR json_type(args) <> 'OBJECT' THEN 'bad_json'
    WHEN (a = 'deliver_part_order' AND (coalesce(json_type(json_extract(args, '$$.order_part_id')), 'NULL') = 'NULL' OR coalesce(json_type(json_extract(args, '$$.delivered')), 'NULL') = 'NULL'))
      OR (a = 'adjust_part_stock' AND (coalesce(json_type(json_extract(args, '$$.part_id')), 'NULL') = 'NULL' OR coalesce(json_type(json_extract(args, '$$.change')), 'NULL') = 'NULL'))
      OR (a = 'place_part_order' AND (coalesce(json_type(json_extract(args, '$$.offer_id')), 'NULL') = 'NULL' OR coalesce(json_type(json_extract(args, '$$.packs')), 'NULL') = 'NULL'))
      OR (a = 'set_order_status' AND (coalesce(json_type(json_extract(args, '$$.order_id')), 'NULL') = 'NULL' OR coalesce(json_type(json_extract(args, '$$.status')), 'NULL') = 'NULL'))
      OR (a = 'delete_order_line' AND (coalesce(json_type(json_extract(args, '$$.order_id')), 'NULL') = 'NULL' OR coalesce(json_type(json_extract(args, '$$.product_id')), 'NULL') = 'NULL'))
      OR (a = 'confirm_order' AND (coalesce(json_type(json_extract(args, '$$.order_id')), 'NULL') = 'NULL'))
      OR (a = 'start_production' AND (coalesce(json_type(json_extract(args, '$$.production_id')), 'NULL') = 'NULL'))
      OR (a = 'finish_production' AND (coalesce(json_type(json_extract(args, '$$.production_id')), 'NULL') = 'NULL' OR coalesce(json_type(json_extract(args, '$$.final_status')), 'NULL') = 'NULL'))
      OR (a = 'set_crew' AND (coalesce(json_type(json_extract(args, '$$.production_id')), 'NULL') = 'NULL' OR coalesce(json_type(json_extract(args, '$$.employee_id')), 'NULL') = 'NULL'))
      OR (a = 'remove_crew' AND (coalesce(json_type(json_extract(args, '$$.production_id')), 'NULL') = 'NULL' OR coalesce(json_type(json_extract(args, '$$.employee_id')), 'NULL') = 'NULL'))
      OR (a = 'replace_crew' AND (coalesce(json_type(json_extract(args, '$$.production_id')), 'NULL') = 'NULL' OR coalesce(json_type(json_extract(args, '$$.old_employee_id')), 'NULL') = 'NULL' OR coalesce(json_type(json_extract(args, '$$.new_employee_id')), 'NULL') = 'NULL'))
      OR (a = 'update_employee' AND (coalesce(json_type(json_extract(args, '$$.employee_id')), 'NULL') = 'NULL'))
      OR (a = 'update_client' AND (coalesce(json_type(json_extract(args, '$$.client_id')), 'NULL') = 'NULL')) THEN 'missing_key'
  END AS reason
  FROM r)
