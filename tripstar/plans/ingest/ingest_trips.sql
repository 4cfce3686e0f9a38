-- uses: accepted as to_load, loaded
SELECT * FROM loaded
