-- One contact line per client; the company name wins over the person's name.
SELECT client_id,
       CASE WHEN company_name IS NOT NULL THEN company_name ELSE first_name || ' ' || last_name END AS client_display_name,
       email, phone, city, address,
       CASE WHEN company_name IS NOT NULL THEN 'Firma' ELSE 'Indywidualny' END AS client_type
FROM customer_accounts
