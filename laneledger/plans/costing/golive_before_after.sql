-- uses: interfacility_weekly
WITH live AS (
    SELECT ship_dc || '-' || dest_dc AS ship_lane, min(coload_act_go_live_dt) AS go_live_date
    FROM lane_rollouts
    GROUP BY ALL
    HAVING ship_lane IS NOT NULL AND go_live_date <= DATE '2026-02-01'
),
weeks AS (
    SELECT DISTINCT ship_lane, week_start, total_trailers, total_spend, total_cube
    FROM interfacility_weekly
    NATURAL JOIN (SELECT year_week, min(date_date) AS week_start FROM fiscal_days GROUP BY ALL) starts
)
SELECT ship_lane, go_live_date,
       sum(if(is_before, total_trailers, 0))::BIGINT AS trailers_before,
       sum(if(is_after, total_trailers, 0))::BIGINT AS trailers_after,
       sum(if(is_before, total_spend, 0))::DECIMAL(18, 4) AS spend_before,
       sum(if(is_after, total_spend, 0))::DECIMAL(18, 4) AS spend_after,
       sum(total_cube) FILTER (is_before) / nullif(trailers_before, 0) AS cube_per_trailer_before,
       sum(total_cube) FILTER (is_after) / nullif(trailers_after, 0) AS cube_per_trailer_after,
       spend_before / nullif(trailers_before, 0) AS cost_per_trailer_before,
       spend_after / nullif(trailers_after, 0) AS cost_per_trailer_after
FROM (
    SELECT *, go_live_date - week_start BETWEEN 7 AND 97 AS is_before,
           week_start - go_live_date BETWEEN 1 AND 91 AS is_after
    FROM live NATURAL LEFT JOIN weeks
)
GROUP BY ship_lane, go_live_date
