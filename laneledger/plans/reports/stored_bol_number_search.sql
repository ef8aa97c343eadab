-- uses: bol_number_search
SELECT * FROM bol_number_search
