-- uses: load_facts
SELECT in_utc(actual_date)::DATE AS event_day, scac, count(*) AS messages,
       count(*) FILTER (detail_code = 'X6') AS pings,
       count(*) FILTER (in_utc(last_updated) > in_utc(actual_date) + INTERVAL 24 HOUR) AS late_messages,
       max(in_utc(last_updated)) AS last_received
FROM status_events
LEFT JOIN load_facts USING (master_bol_id)
WHERE actual_date IS NOT NULL
GROUP BY ALL
