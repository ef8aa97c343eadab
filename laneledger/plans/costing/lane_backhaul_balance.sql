-- uses: activity_rows
SELECT ship_year, least(origin_plant_id, dest_plant_id) AS plant_a, greatest(origin_plant_id, dest_plant_id) AS plant_b,
       count(DISTINCT bol) FILTER (origin_plant_id < dest_plant_id) AS moves_a_to_b,
       count(DISTINCT bol) FILTER (origin_plant_id > dest_plant_id) AS moves_b_to_a,
       abs(moves_a_to_b - moves_b_to_a) AS unpaired_moves,
       least(moves_a_to_b, moves_b_to_a) / greatest(moves_a_to_b, moves_b_to_a) AS balance
FROM activity_rows
WHERE mode_group IS NOT NULL AND ship_year IS NOT NULL AND NOT contains(folded(bol), 'CANCEL')
  AND origin_plant_id NOT IN ('', dest_plant_id) AND dest_plant_id <> ''
GROUP BY ship_year, plant_a, plant_b
