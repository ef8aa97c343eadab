-- uses: lane_file_load
SELECT avg(lat) AS center_lat, avg(lng) AS center_lng, count(lat) AS lat_values, count(lng) AS lng_values
FROM (SELECT unnest([from_lat, to_lat]) AS lat, unnest([from_lng, to_lng]) AS lng FROM lane_file_load)
