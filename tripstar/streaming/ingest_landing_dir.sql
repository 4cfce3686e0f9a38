-- uses: ingest_csv_files
SELECT * FROM ingest_csv_files
