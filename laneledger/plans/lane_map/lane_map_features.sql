-- uses: lane_file_load
WITH drawn AS (
    SELECT *, to_lat + to_lng IS NOT NULL AS has_end,
           min(total_trl::DOUBLE) OVER () AS fewest, max(total_trl::DOUBLE) OVER () AS most,
           MAP {'HDS': 'yellow', 'HDP': 'orange'} AS colors
    FROM lane_file_load
    QUALIFY usable
)
SELECT lane, 'line' AS feature, from_lat AS lat, from_lng AS lng, to_lat AS end_lat, to_lng AS end_lng,
       if(trim(folded(colr), ' ') IN ('BLUE', 'RED'), lower(trim(colr, ' ')), 'gray') AS color,
       ifnull(1 + 9 * (total_trl - fewest) / nullif(most - fewest, 0), 1) AS width,
       concat(lane, ' (', total_trl_text, ')') AS tooltip
FROM drawn WHERE has_end
UNION ALL
SELECT lane, 'start', from_lat, from_lng, NULL, NULL, ifnull(colors[trim(o_bus, ' ')], 'black'), NULL,
       concat('Start: ', o_bus)
FROM drawn
UNION ALL
SELECT lane, 'end', to_lat, to_lng, NULL, NULL, ifnull(colors[trim(d_bus, ' ')], 'black'), NULL, concat('End: ', d_bus)
FROM drawn WHERE has_end
