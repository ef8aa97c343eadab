-- uses: reference_search
SELECT * FROM reference_search
