WITH pings AS (
    SELECT DISTINCT master_bol_id, in_utc(actual_date) AS moment
    FROM status_events
    SEMI JOIN loads USING (master_bol_id)
    WHERE detail_code = 'X6' AND actual_date IS NOT NULL
),
steps AS (
    SELECT master_bol_id, moment AS gap_start, lead(moment) OVER in_order AS gap_end,
           row_number() OVER in_order AS pings_before
    FROM pings
    WINDOW in_order AS (PARTITION BY master_bol_id ORDER BY moment)
)
SELECT master_bol_id, row_number() OVER (PARTITION BY master_bol_id ORDER BY gap_start)::INT AS gap_no,
       gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 3600e6 AS gap_hours, pings_before
FROM steps
WHERE gap_end > gap_start + INTERVAL 4 HOUR
