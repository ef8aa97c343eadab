SELECT DISTINCT ON (event_id)
       event_id, master_bol_id, detail_code, in_utc(e.create_date) AS create_date,
       in_utc(e.appointment_date) AS appointment_date, in_utc(e.actual_date) AS actual_date,
       status_reason, status_reason_code, in_utc(e.last_updated) AS last_updated,
       count(*) OVER (PARTITION BY event_id) AS times_received
FROM status_events e
ORDER BY event_id, e.last_updated DESC, e.actual_date DESC NULLS LAST, e.create_date DESC NULLS LAST,
         e.appointment_date DESC NULLS LAST, master_bol_id DESC, detail_code DESC NULLS LAST,
         status_reason_code DESC NULLS LAST, status_reason DESC NULLS LAST
