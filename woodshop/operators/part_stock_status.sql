-- Stocked parts with a warning when strictly below minimum.
SELECT part_id, part_name, stock.available_units AS available_units, stock.min_units AS min_units, stock.max_units AS max_units,
       CASE WHEN stock.available_units < stock.min_units THEN 'UWAGA: Poniżej minimum!' ELSE 'Stan OK' END AS status_note
FROM part_master WHERE stock IS NOT NULL
