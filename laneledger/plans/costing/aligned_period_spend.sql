-- uses: weekly_lane_costs
SELECT ship_lane, aligned_period,
       sum(if(fiscal_year = 2024, total_trailers, 0))::BIGINT AS trailers_2024,
       sum(if(fiscal_year = 2025, total_trailers, 0))::BIGINT AS trailers_2025,
       sum(if(fiscal_year = 2024, total_spend, 0))::DECIMAL(18, 4) AS spend_2024,
       sum(if(fiscal_year = 2025, total_spend, 0))::DECIMAL(18, 4) AS spend_2025,
       (spend_2025 - spend_2024)::DECIMAL(18, 4) AS spend_change
FROM weekly_lane_costs
NATURAL JOIN (SELECT DISTINCT fiscal_year, fiscal_week, aligned_period FROM fiscal_days) alignment
WHERE fiscal_year IN (2024, 2025) AND aligned_period <> 'N'
GROUP BY ship_lane, aligned_period
