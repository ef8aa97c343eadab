-- uses: master_freshness
SELECT * FROM master_freshness
