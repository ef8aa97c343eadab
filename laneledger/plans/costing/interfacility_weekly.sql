-- uses: weekly_lane_costs, weekly_lane_volume
WITH lh AS (SELECT * EXCLUDE (mode_group) RENAME (cube_ft AS lh_cube, cogs AS lh_cogs, weight_lb AS lh_weight)
            FROM weekly_lane_volume WHERE mode_group = 'LH'),
sto AS (SELECT * EXCLUDE (mode_group) RENAME (cube_ft AS sto_cube, cogs AS sto_cogs, weight_lb AS sto_weight)
        FROM weekly_lane_volume WHERE mode_group = 'STO'),
schedule AS (SELECT DISTINCT ship_dc || '-' || dest_dc AS ship_lane, COLUMNS('_dt$') FROM lane_rollouts),
weeks AS (
    SELECT costs.*, coalesce(COLUMNS('_(cube|cogs|weight)$'), 0), COLUMNS('_dt$')
    FROM weekly_lane_costs costs NATURAL LEFT JOIN lh NATURAL LEFT JOIN sto NATURAL LEFT JOIN schedule
)
SELECT COLUMNS('^ship_lane|^fiscal_|^year_|_trailers$|_spend$'),
       (lh_cube + sto_cube)::DECIMAL(18, 4) AS total_cube, (lh_cogs + sto_cogs)::DECIMAL(18, 4) AS total_cogs,
       (lh_weight + sto_weight)::DECIMAL(18, 4) AS total_weight,
       COLUMNS('_(cube|cogs|weight|dt)$'),
       (coload_act_go_live_dt <= DATE '2026-02-01') IS TRUE AS go_live_flag
FROM weeks
