-- The trips of the uploads without a bad row. Each upload is a batch of its own.
-- uses: staged
SELECT *, upload_id AS batch
FROM staged
WHERE upload_id NOT IN (SELECT upload_id FROM staged WHERE len(broken) > 0)
