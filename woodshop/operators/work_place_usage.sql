-- Productions per work place, unused ones with 0.
SELECT k.code_id AS work_place_id, k.code_name AS work_place_description, count(p.production_id) AS total_productions_handled
FROM code_lists k LEFT JOIN production_runs p ON p.work_place_id = k.code_id
WHERE k.list_name = 'work_place' GROUP BY k.code_id, k.code_name
