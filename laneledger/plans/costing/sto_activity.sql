-- uses: bills_with_plants
SELECT DISTINCT feed, bol, po_number, ship_period, ship_week, ship_year, bu,
       origin_name, origin_code, origin_cc, dest_name, dest_code, dest_cc,
       settlement_total, create_date, actual_ship, pro_number, origin_zip, dest_zip,
       division, region_name, network_name, carrier_mode,
       sto_expense, hds_transfer_trl, hdp_transfer_trl, yard_shuttle_moves_trl, return_trl, sto_trl, mode_group,
       origin_xd_flag, origin_plant_name, origin_id_original, origin_plant_id,
       dest_xd_flag, dest_source_business, dest_plant_name, dest_id_original,
       dest_if_transfer AS dest_plant_id, origin_plant_id || '-' || dest_plant_id AS ship_lane
FROM bills_with_plants
WHERE family = 'sto' AND eligible
