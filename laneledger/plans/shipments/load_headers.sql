SELECT master_bol_id, master_bol_status, load_owner, created_by, handling_units, comments,
       pod_received, proof_of_pickup,
       time_text(l.created_date_timestamp) AS shipment_created_date,
       time_text(l.pickup_earliest) AS pickup_earliest,
       time_text(l.pickup_latest) AS pickup_latest,
       time_text(l.drop_earliest) AS drop_earliest,
       time_text(l.drop_latest) AS drop_latest,
       time_text(l.drop_earliest)::DATE AS report_dt,
       fiscal_year, fiscal_quarter, fiscal_period, fiscal_week,
       in_utc(l.last_updated) AS last_updated
FROM loads l
LEFT JOIN fiscal_days ON date_date = time_text(l.drop_earliest)::DATE
