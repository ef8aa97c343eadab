SELECT DISTINCT master_bol_id, dc_report AS reporting_dc, cc_report AS reporting_cc
FROM load_addresses
JOIN facilities ON loc_code = location_code
WHERE shipment_addr_type = 'consignee'
