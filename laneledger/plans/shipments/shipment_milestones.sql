WITH times AS (
    SELECT master_bol_id,
           max(moment) FILTER (code = 'AA') AS pickup_appt,
           min(moment) FILTER (code = 'X3') AS pickup_arrived,
           max(moment) FILTER (code = 'AF') AS actual_shipped,
           max(moment) FILTER (code = 'AB') AS delivery_appt,
           min(moment) FILTER (code = 'X1') AS drop_arrived,
           min(moment) FILTER (code = 'CD') AS delivery_complete,
           min(moment) FILTER (code IN ('X1', 'CD')) AS actual_delivery
    FROM (SELECT master_bol_id, detail_code AS code, in_utc(actual_date) AS moment FROM status_events)
    SEMI JOIN loads USING (master_bol_id)
    WHERE code <> 'X6'
    GROUP BY master_bol_id
)
SELECT * EXCLUDE (elapsed), sign(elapsed) * ((abs(elapsed) + 180) // 360) / 10 AS transit_hrs
FROM (SELECT *, (floor(epoch(actual_delivery)) - floor(epoch(actual_shipped)))::BIGINT AS elapsed FROM times)
