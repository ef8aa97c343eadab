-- The rows of both activity tables.
-- uses: linehaul_activity, sto_activity
SELECT * FROM linehaul_activity
UNION ALL BY NAME
SELECT * FROM sto_activity
