-- uses: load_endpoints
SELECT DISTINCT master_bol_id, side, e.site_name AS address_name, zip AS postal_code,
       ifnull(f.dc_name, 'No DC') AS dc_name, ifnull(f.market, 'No Mrkt') AS market,
       ifnull(f.plant_id, '-') AS plant_id, ifnull(f.bus_org, '-') AS bus_org, ifnull(f.xd_flag, '-') AS xd_flag
FROM load_endpoints e
LEFT JOIN facilities f USING (site_name)
WHERE master_bol_id IN (
    SELECT master_bol_id
    FROM (SELECT master_bol_id, unnest(carriers) AS c FROM loads)
    WHERE c.carrier_mode = 'Truckload'
)
