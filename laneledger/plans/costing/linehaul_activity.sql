-- uses: bills_with_plants
SELECT feed, create_date, invoice_date, actual_ship, bol, pro_number, scac,
       origin_name, origin_zip, origin_code, origin_cc, dest_name, dest_zip, dest_code, dest_cc,
       settlement_total, invoice_number, invoice_gl, po_number, invoice_weight, carrier_mode, gl_account_match,
       division, region_name, network_name, bu, ship_period, ship_week, ship_year,
       lh_expense, contract_trl, overflow_trl, return_trl, lh_trl, mode_group,
       origin_xd_flag, origin_plant_name, origin_id_original, origin_plant_id,
       dest_xd_flag, dest_source_business, dest_plant_name, dest_id_original,
       if(mode_group = 'LH', dest_if_linehaul, dest_if_transfer) AS dest_plant_id,
       origin_plant_id || '-' || dest_plant_id AS ship_lane
FROM bills_with_plants
WHERE family = 'lh' AND eligible
