-- Unique name and contact combinations occurring more than once, ignoring case and trailing blanks.
WITH v AS (
  SELECT 'code_lists.' || list_name AS table_name, 'code_name' AS columns, COALESCE(lower(rtrim(code_name)), '') AS value_text
  FROM code_lists WHERE list_name IN ('part_category', 'product_category', 'role', 'shipper', 'order_status', 'production_status')
  UNION ALL SELECT 'code_lists.supplier', 'code_name,detail', COALESCE(lower(rtrim(code_name)), '') || '|' || COALESCE(lower(rtrim(detail)), '')
  FROM code_lists WHERE list_name = 'supplier'
  UNION ALL SELECT 'customer_accounts', 'phone,email', COALESCE(lower(rtrim(phone)), '') || '|' || COALESCE(lower(rtrim(email)), '') FROM customer_accounts
  UNION ALL SELECT 'customer_accounts', 'company_name,nip', COALESCE(lower(rtrim(company_name)), '') || '|' || COALESCE(lower(rtrim(nip)), '')
  FROM customer_accounts WHERE company_name IS NOT NULL
  UNION ALL SELECT 'staff_members', 'email,phone', COALESCE(lower(rtrim(email)), '') || '|' || COALESCE(lower(rtrim(phone)), '') FROM staff_members)
SELECT table_name, columns, value_text, count(*) AS rows FROM v GROUP BY ALL HAVING count(*) > 1
