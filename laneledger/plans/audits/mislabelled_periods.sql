-- uses: activity_rows
WITH labelled AS (
    SELECT *, string_split('FEB MAR APR MAY JUN JUL AUG SEP OCT NOV DEC JAN', ' ') AS months
    FROM activity_rows
    NATURAL LEFT JOIN (SELECT DISTINCT fiscal_year AS ship_year, fiscal_week AS ship_week, fiscal_period
                       FROM fiscal_days) weeks
)
SELECT feed, ship_year, ship_period, fiscal_period,
       if(fiscal_period IS NULL, 'unknown_week',
          if(list_contains(months, ship_period), 'other_period', 'unknown_month')) AS finding,
       count(*) AS row_count, ifnull(sum(settlement_total), 0)::DECIMAL(18, 4) AS spend
FROM labelled
WHERE mode_group IS NOT NULL AND (months[fiscal_period] = ship_period) IS NOT TRUE
GROUP BY ALL
