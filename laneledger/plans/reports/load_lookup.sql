-- uses: shipment_master
SELECT * FROM shipment_master WHERE master_bol_id = '710000000000'
