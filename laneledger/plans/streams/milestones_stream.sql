-- uses: shipment_milestones
SELECT * FROM shipment_milestones
