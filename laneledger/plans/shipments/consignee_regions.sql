SELECT DISTINCT master_bol_id, state_province, ifnull(r.region_name, 'No Region') AS region_name,
       ifnull(r.rp_region, 'No Region') AS rp_region, ifnull(r.rp_div, 'No Division') AS rp_div
FROM load_addresses
LEFT JOIN state_regions r ON state_code = state_province
WHERE shipment_addr_type = 'consignee'
