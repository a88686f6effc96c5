-- Bill of materials of products whose id or exact name (ignoring case) is '${search}'.
SELECT p.product_id, pm.part_id, pm.part_name, u.r.quantity_needed AS quantity_needed, k.code_name AS part_category, p.product_name AS for_product
FROM product_master p, unnest(p.recipe) AS u(r)
JOIN part_master pm ON pm.part_id = u.r.part_id
LEFT JOIN code_lists k ON k.list_name = 'part_category' AND k.code_id = pm.category_id
WHERE CAST(p.product_id AS VARCHAR) = '${search}' OR lower(p.product_name) = lower('${search}')
