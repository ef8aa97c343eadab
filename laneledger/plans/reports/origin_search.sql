-- uses: published_master
SELECT master_bol_id, shipment_id, bol_number, origin_location_code, origin_site_name, origin_zip,
       lane_description, master_bol_status, load_owner
FROM published_master
WHERE contains(concat_ws(' ', folded(origin_location_code), folded(origin_site_name), folded(origin_zip)), 'PAPER')
