-- uses: shipment_master
SELECT * FROM shipment_master WHERE direction IN ('LH', 'STO')
