-- uses: interfacility_weekly
WITH quarter AS (
    SELECT ship_lane AS lane, fiscal_period, fiscal_year, bool_or(go_live_flag) AS live,
           sum(total_cogs) AS goods, sum(total_spend)::DOUBLE AS paid, sum(total_cube)::DOUBLE AS space,
           sum(total_trailers)::BIGINT AS trailers, if(goods = 0, 0, paid / goods) AS rate
    FROM interfacility_weekly
    WHERE year_week % 100 BETWEEN 1 AND 13
    GROUP BY ship_lane, fiscal_period, fiscal_year
)
SELECT lane, fiscal_period, b.live AS go_live_flag,
       a.goods::DOUBLE AS cogs_2024, b.goods::DOUBLE AS cogs_2025, a.paid AS cost_2024, b.paid AS cost_2025,
       a.space AS cube_2024, b.space AS cube_2025, a.trailers AS trailers_2024, b.trailers AS trailers_2025,
       a.rate AS freight_pct_cogs_2024, b.rate AS freight_pct_cogs_2025,
       ifnull(a.goods / nullif(sum(a.goods) OVER same_period, 0), 0) AS lane_mix_pct_2024,
       ifnull(b.goods / nullif(sum(b.goods) OVER same_period, 0), 0) AS lane_mix_pct_2025,
       lane_mix_pct_2024 * sum(b.goods) OVER same_period * b.rate AS cost_old_mix_new_rate,
       lane_mix_pct_2025 * sum(b.goods) OVER same_period * a.rate AS cost_new_mix_old_rate,
       cost_old_mix_new_rate - a.paid AS lane_mix_effect
FROM quarter a
JOIN quarter b USING (lane, fiscal_period)
WHERE a.fiscal_year = 2024 AND b.fiscal_year = 2025
WINDOW same_period AS (PARTITION BY fiscal_period)
