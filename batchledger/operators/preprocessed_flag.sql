-- uses: batch_status
SELECT batch, preprocessed FROM batch_status
