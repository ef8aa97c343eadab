-- uses: lane_period_volume, lane_period_costs
WITH costs AS (SELECT * EXCLUDE (ship_period) FROM lane_period_costs),
sides AS (
    SELECT v.*, COLUMNS('cost$'), 'Complete Data' AS data_status
    FROM lane_period_volume v JOIN costs USING (ship_lane, fiscal_year, fiscal_period)
    UNION ALL BY NAME
    SELECT * REPLACE (false AS go_live_flag), if(ship_lane IS NULL, 'Cost Only', 'Volume Only') AS data_status
    FROM lane_period_volume ANTI JOIN costs USING (ship_lane, fiscal_year, fiscal_period)
    UNION ALL BY NAME
    SELECT *, false AS go_live_flag, 'Cost Only' AS data_status
    FROM costs ANTI JOIN lane_period_volume USING (ship_lane, fiscal_year, fiscal_period)
)
SELECT ship_lane, fiscal_year, fiscal_period, go_live_flag, data_status,
       sum(coalesce(COLUMNS('(cogs|_ft|_lb|cost)$'), 0))::DECIMAL(18, 4), sum(trailers)::BIGINT AS trailers
FROM sides
GROUP BY ALL
