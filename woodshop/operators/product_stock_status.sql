-- Stocked products with below-minimum and empty-stock alerts.
SELECT product_id, product_name, stock.available_units AS available_units, stock.min_units AS min_units, stock.max_units AS max_units,
       CASE WHEN stock.available_units < stock.min_units THEN 'UWAGA: Poniżej minimum!'
            WHEN stock.available_units = 0 THEN 'BRAK NA STANIE' ELSE 'Stan OK' END AS stock_alert
FROM product_master WHERE stock IS NOT NULL
