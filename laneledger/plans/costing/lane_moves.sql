-- uses: activity_rows
SELECT DISTINCT bol, ship_lane, ship_year, ship_week, mode_group, settlement_total, weeks.*
FROM activity_rows
LEFT JOIN (SELECT DISTINCT * EXCLUDE (date_date, aligned_period) FROM fiscal_days) weeks
       ON fiscal_year = ship_year AND fiscal_week = ship_week
WHERE mode_group IS NOT NULL
