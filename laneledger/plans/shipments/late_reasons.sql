SELECT DISTINCT master_bol_id, stage, status_reason_code AS reason_code
FROM status_events
JOIN (VALUES ('AF', 'pickup'), ('X1', 'delivery')) stages (detail_code, stage) USING (detail_code)
