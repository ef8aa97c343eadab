-- uses: weekly_lane_volume, weekly_lane_costs
WITH weeks AS (
    SELECT *, lag(year_week) OVER (ORDER BY year_week) AS week_before
    FROM (SELECT DISTINCT * EXCLUDE (date_date, aligned_period) FROM fiscal_days)
),
unbilled AS (FROM weekly_lane_volume NATURAL ANTI JOIN weekly_lane_costs)
SELECT u.*,
       CASE WHEN u.ship_lane IS NULL THEN 'unknown_lane'
            WHEN weeks.year_week IS NULL THEN 'off_calendar'
            ELSE if(c.year_week IS NULL, 'no_bill', 'billed_week_before') END AS finding
FROM unbilled u
NATURAL LEFT JOIN weeks
LEFT JOIN weekly_lane_costs c ON c.ship_lane = u.ship_lane AND c.year_week = week_before
