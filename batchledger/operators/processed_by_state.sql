-- uses: batch_status
SELECT state, CAST(count(*) FILTER (WHERE NOT processed) AS BIGINT) AS not_processed,
       CAST(count(*) FILTER (WHERE processed) AS BIGINT) AS processed_count
FROM batch_status WHERE processed IS NOT NULL GROUP BY state
