-- uses: staged
SELECT * EXCLUDE (broken) FROM staged
