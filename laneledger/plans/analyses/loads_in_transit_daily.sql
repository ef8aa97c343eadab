-- uses: load_facts
SELECT date_date, carrier_mode, count(*) AS in_transit,
       count(*) FILTER (actual_shipped::DATE = date_date) AS departures,
       count(*) FILTER (actual_delivery::DATE = date_date) AS arrivals
FROM load_facts
JOIN fiscal_days ON date_date BETWEEN actual_shipped::DATE AND actual_delivery::DATE
WHERE actual_delivery >= actual_shipped
GROUP BY ALL
