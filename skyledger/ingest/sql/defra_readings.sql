-- uses: reading_lists
SELECT * FROM reading_lists WHERE provider = 'DEFRA'
