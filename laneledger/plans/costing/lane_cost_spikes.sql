-- uses: weekly_lane_costs
WITH weeks AS (
    SELECT ship_lane, year_week, week_start, total_trailers AS trailers, total_spend::DECIMAL(28, 4) AS spend
    FROM weekly_lane_costs
    NATURAL JOIN (SELECT year_week, min(date_date) AS week_start FROM fiscal_days GROUP BY ALL) starts
    WHERE ship_lane IS NOT NULL AND total_trailers > 0
)
SELECT w.ship_lane, w.year_week, w.week_start, w.spend / w.trailers AS cost_per_trailer,
       count(earlier.trailers) AS baseline_weeks, sum(earlier.spend) / sum(earlier.trailers) AS baseline_cost,
       baseline_weeks >= 4 AND 2 * w.spend * sum(earlier.trailers)::BIGINT > 3 * sum(earlier.spend) * w.trailers
           AS is_spike
FROM weeks w
LEFT JOIN weeks earlier ON earlier.ship_lane = w.ship_lane AND w.week_start - earlier.week_start BETWEEN 1 AND 91
GROUP BY w.ship_lane, w.year_week, w.week_start, w.spend, w.trailers
