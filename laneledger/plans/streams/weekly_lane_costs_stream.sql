-- uses: weekly_lane_costs
SELECT * FROM weekly_lane_costs
