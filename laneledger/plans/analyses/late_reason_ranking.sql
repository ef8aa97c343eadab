-- uses: late_reasons, load_facts
SELECT scac, stage, reason_code, count(DISTINCT master_bol_id) AS load_count,
       load_count / sum(load_count) OVER (PARTITION BY scac, stage) AS reason_share,
       rank() OVER (PARTITION BY scac, stage ORDER BY load_count DESC)::INT AS place
FROM late_reasons
JOIN load_facts USING (master_bol_id)
WHERE reason_code IS NOT NULL
GROUP BY scac, stage, reason_code
