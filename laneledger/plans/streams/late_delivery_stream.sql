-- uses: shipment_milestones
SELECT master_bol_id,
       CASE WHEN actual_delivery > delivery_appt THEN 'late'
            WHEN actual_delivery IS NULL AND delivery_appt < TIMESTAMP '2026-02-01' THEN 'overdue' END AS alert,
       delivery_appt, actual_delivery,
       (epoch_us(ifnull(actual_delivery, TIMESTAMP '2026-02-01')) - epoch_us(delivery_appt)) / 3600e6 AS hours_late
FROM shipment_milestones
JOIN loads USING (master_bol_id)
WHERE alert IS NOT NULL AND master_bol_status IS DISTINCT FROM 'Cancelled'
