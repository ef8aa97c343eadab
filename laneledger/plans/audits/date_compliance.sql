-- uses: load_headers, shipment_milestones
WITH verdicts AS (
    SELECT master_bol_id, load_owner,
           list_count([shipment_created_date, pickup_earliest, pickup_latest, drop_earliest, drop_latest]) < 5
               AS unreadable_time,
           report_dt IS NOT NULL AND fiscal_year IS NULL AS outside_calendar,
           pickup_latest < pickup_earliest AS pickup_window_reversed,
           drop_latest < drop_earliest AS drop_window_reversed,
           drop_latest < pickup_earliest AS drop_before_pickup,
           actual_delivery < actual_shipped AS delivered_before_shipped,
           master_bol_status = 'Delivered' AND actual_delivery IS NULL AS delivery_unreported
    FROM load_headers
    LEFT JOIN shipment_milestones USING (master_bol_id)
)
SELECT master_bol_id, rule_name, load_owner
FROM (UNPIVOT verdicts ON COLUMNS(* EXCLUDE (master_bol_id, load_owner)) INTO NAME rule_name VALUE broken)
WHERE broken
