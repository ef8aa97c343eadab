-- uses: load_lookup
SELECT * FROM load_lookup
