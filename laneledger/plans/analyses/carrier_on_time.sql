-- uses: load_facts
SELECT scac, fiscal_year, fiscal_period, count(*) AS load_count,
       count(pickup_delay) AS pickups_measured, count(*) FILTER (pickup_delay <= 0) AS pickups_on_time,
       count(delay) AS deliveries_measured, count(*) FILTER (delay <= 0) AS deliveries_on_time,
       avg((delay <= 0)::INT) AS on_time_share, avg(delay / 3600e6) FILTER (delay > 0) AS avg_hours_late
FROM (
    SELECT *, epoch_us(pickup_arrived) - epoch_us(pickup_appt) AS pickup_delay,
           epoch_us(actual_delivery) - epoch_us(delivery_appt) AS delay
    FROM load_facts
)
GROUP BY ALL
