-- uses: lane_file_load
SELECT CASE WHEN lane IS NULL THEN 'missing'
            WHEN NOT contains(lane, '-') THEN 'no_dash'
            WHEN lane[1] = '-' THEN if(lane[-1] = '-', 'no_ends', 'no_origin')
            ELSE if(lane[-1] = '-', 'no_destination', 'ok') END AS lane_shape,
       count(*) AS row_count, count(DISTINCT lane) AS lane_count, ifnull(sum(total_trl), 0)::BIGINT AS trailers,
       count(*) - count(to_lat + to_lng) AS unplaced_rows
FROM lane_file_load
GROUP BY ALL
