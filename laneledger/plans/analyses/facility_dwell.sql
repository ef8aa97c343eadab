-- uses: load_facts
WITH visits (location_code, stage, minutes) AS (
    SELECT origin_location_code, 'pickup', (epoch_us(actual_shipped) - epoch_us(pickup_arrived)) / 60e6 FROM load_facts
    UNION ALL
    SELECT dest_location_code, 'delivery', (epoch_us(delivery_complete) - epoch_us(drop_arrived)) / 60e6 FROM load_facts
)
SELECT location_code, stage, count(*) AS stops, avg(minutes) AS avg_minutes, median(minutes) AS median_minutes,
       max(minutes) AS max_minutes, count(*) FILTER (minutes > 120) AS long_stops
FROM visits
WHERE location_code IS NOT NULL AND minutes >= 0
GROUP BY ALL
