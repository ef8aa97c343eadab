-- uses: lane_cost_waterfall
SELECT fiscal_period,
       row_number() OVER (
           PARTITION BY fiscal_period
           ORDER BY NOT go_live_flag, list_position(['Medium', 'Low', 'High'], volume_confidence),
                    -abs(total_cost_diff), lane
       )::INT AS place,
       lane, go_live_flag, volume_confidence, cost_2024, cost_2025, total_cost_diff, cost_trend
FROM lane_cost_waterfall
WHERE lane IS NOT NULL AND fiscal_period IS NOT NULL
QUALIFY place <= 10
