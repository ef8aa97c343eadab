SELECT master_bol_id, s.shipment_id, s.shipment_type,
       number_text(s.actual_weight)::DOUBLE AS actual_weight,
       number_text(s.planned_weight)::DOUBLE AS planned_weight,
       number_text(s.ordered_weight)::DOUBLE AS ordered_weight,
       number_text(s.delivered_weight)::DOUBLE AS delivered_weight
FROM (SELECT master_bol_id, unnest(shipments) AS s FROM loads)
WHERE s IS NOT NULL
