-- One dictionary as id and name pairs: list '${list_name}'.
SELECT code_id, code_name, detail FROM code_lists WHERE list_name = '${list_name}'
