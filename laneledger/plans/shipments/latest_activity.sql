SELECT DISTINCT ON (master_bol_id)
       master_bol_id, a.activity_type AS latest_activity_type, a.activity_status AS latest_activity_status,
       time_text(a.create_date) AS latest_activity_date, a.activity_info
FROM (SELECT master_bol_id, unnest(activities) AS a, generate_subscripts(activities, 1) AS place FROM loads)
WHERE a IS NOT NULL
ORDER BY master_bol_id, latest_activity_date DESC NULLS LAST, place DESC
