-- uses: staged
SELECT row_seq, upload_id, unnest(broken) AS rule FROM staged
