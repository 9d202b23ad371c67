-- uses: batch_status
SELECT * FROM batch_status
