-- uses: load_endpoints, reference_pivot
WITH visits AS (
    FROM load_endpoints
    JOIN (SELECT DISTINCT ON (site_name) site_name, plant_id, bus_org
          FROM facilities WHERE plant_id IS NOT NULL ORDER BY ALL DESC NULLS LAST) USING (site_name)
),
points AS (
    SELECT DISTINCT ON (plant_id) plant_id, count(*) AS votes, latitude, longitude, bus_org
    FROM visits
    WHERE abs(latitude) <= 90 AND abs(longitude) <= 180 AND abs(latitude) + abs(longitude) > 0
    GROUP BY ALL
    ORDER BY ALL DESC NULLS LAST
),
trips AS (
    SELECT master_bol_id, max(plant_id) FILTER (side = 'shipper') AS origin,
           max(plant_id) FILTER (side = 'consignee') AS dest
    FROM visits
    GROUP BY ALL
)
SELECT origin || '-' || ifnull(dest, '-') AS lane, direction,
       o.latitude AS from_lat, o.longitude AS from_lng, d.latitude AS to_lat, d.longitude AS to_lng,
       if(direction = 'LH', 'blue', 'red') AS colr, trailers::TEXT AS total_trl_text, trailers AS total_trl,
       o.bus_org AS o_bus, d.bus_org AS d_bus, o.plant_id IS NOT NULL AS usable
FROM (SELECT origin, dest, direction, count(*) AS trailers FROM trips NATURAL JOIN reference_pivot GROUP BY ALL)
LEFT JOIN points o ON o.plant_id = origin
LEFT JOIN points d ON d.plant_id = dest
WHERE direction <> 'IB' AND origin IS NOT NULL
