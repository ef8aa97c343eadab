-- uses: lane_moves
SELECT ship_lane, COLUMNS('^(fiscal|year)_'),
       count(*) FILTER (driven) AS total_trailers,
       count(*) FILTER (driven AND mode_group = 'LH') AS lh_trailers,
       count(*) FILTER (driven AND mode_group = 'STO') AS sto_trailers,
       sum(paid)::DECIMAL(18, 4) AS total_spend,
       sum(if(mode_group = 'LH', paid, 0))::DECIMAL(18, 4) AS lh_spend,
       sum(if(mode_group = 'STO', paid, 0))::DECIMAL(18, 4) AS sto_spend
FROM (SELECT *, NOT contains(folded(bol), 'CANCEL') AS driven, ifnull(settlement_total, 0) AS paid FROM lane_moves)
GROUP BY ALL
