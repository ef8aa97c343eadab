-- uses: bills_with_plants
SELECT feed, bol, origin_name, origin_zip, dest_name, dest_zip,
       origin_xd_flag, origin_plant_name, origin_id_original, origin_plant_id,
       dest_xd_flag, dest_source_business, dest_plant_name, dest_id_original,
       if(family = 'lh', dest_if_linehaul, dest_if_transfer) AS dest_plant_id,
       origin_plant_id || '-' || dest_plant_id AS ship_lane
FROM bills_with_plants
