SELECT master_bol_id, shipment_addr_type AS side, location_code, site_name, address_1, address_2, city,
       state_province AS state, postal_code AS zip, country_code AS country,
       number_text(lat_degrees)::DOUBLE / 1000000 * if(lat_direction = 'S', -1, 1) AS latitude,
       number_text(long_degrees)::DOUBLE / 1000000 * if(long_direction = 'W', -1, 1) AS longitude,
       addr_type
FROM load_addresses
WHERE shipment_addr_type IN ('shipper', 'consignee')
