-- uses: unpreprocessed_batches, preprocessed_batches, cloud_processed_flag
SELECT 'unpreprocessed' AS lifecycle, batch FROM unpreprocessed_batches
UNION ALL
SELECT 'preprocessed', batch FROM preprocessed_batches
UNION ALL
SELECT CASE WHEN processed THEN 'processed' ELSE 'unprocessed' END, batch
FROM cloud_processed_flag WHERE stage = 'developed'
