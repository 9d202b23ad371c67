-- uses: batch_status
SELECT CAST(coalesce(sum(upload_raws), 0) AS BIGINT) AS uploaded,
       CAST(coalesce(sum(developed_jpgs), 0) AS BIGINT) AS developed
FROM batch_status
