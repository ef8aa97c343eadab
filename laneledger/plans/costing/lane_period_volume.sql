-- uses: interfacility_weekly
SELECT ship_lane, fiscal_year, fiscal_period, go_live_flag,
       sum(total_cogs)::DECIMAL(18, 4) AS cogs, sum(COLUMNS(['lh_cogs', 'sto_cogs']))::DECIMAL(18, 4),
       sum(total_cube)::DECIMAL(18, 4) AS cube_ft, sum(total_weight)::DECIMAL(18, 4) AS weight_lb,
       sum(total_trailers)::BIGINT AS trailers
FROM interfacility_weekly
WHERE fiscal_year IN (2024, 2025)
GROUP BY ALL
