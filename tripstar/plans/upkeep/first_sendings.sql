-- The loadable uploads that repeat no earlier one.
-- uses: accepted, resent_uploads
SELECT * FROM accepted ANTI JOIN resent_uploads USING (upload_id)
