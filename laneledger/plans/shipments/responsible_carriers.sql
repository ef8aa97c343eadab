SELECT master_bol_id, c.carrier_name, c.scac, c.carrier_mode, c.service_level,
       try_cast(try_cast(number_text(c.service_days) AS DECIMAL(18, 0)) AS INT) AS service_days,
       number_text(c.distance)::DOUBLE AS distance_miles,
       c.mc_number, c.us_dot
FROM (SELECT master_bol_id, unnest(carriers) AS c FROM loads)
WHERE c.carrier_type = 'Responsible'
