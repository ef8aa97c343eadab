SELECT mode_group, origin_plant_id || '-' || dest_plant_id AS ship_lane, COLUMNS('^(fiscal|year)_'),
       round(sum(COLUMNS(['cube_ft', 'cogs', 'weight_lb'])), 4)::DECIMAL(18, 4)
FROM lane_volumes
WHERE feed || ' ' || mode_group IN ('lh_delivery LH', 'sto_shipment STO')
GROUP BY ALL
