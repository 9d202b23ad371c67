-- uses: batch_status
SELECT 'uploads' AS stage, CAST(count(*) FILTER (WHERE upload_azure AND NOT upload_lts) AS BIGINT) AS batches FROM batch_status
UNION ALL SELECT 'developed', CAST(count(*) FILTER (WHERE developed_azure AND NOT developed_lts) AS BIGINT) FROM batch_status
UNION ALL SELECT 'cutouts', CAST(count(*) FILTER (WHERE cutouts_azure AND NOT cutouts_lts) AS BIGINT) FROM batch_status
