-- uses: batch_status
SELECT CAST(count(*) FILTER (WHERE NOT preprocessed) AS BIGINT) AS not_preprocessed,
       CAST(count(*) FILTER (WHERE preprocessed IS NULL) AS BIGINT) AS preprocessed_unknown,
       CAST(count(*) FILTER (WHERE NOT processed) AS BIGINT) AS not_processed,
       CAST(count(*) FILTER (WHERE processed IS NULL) AS BIGINT) AS processed_unknown
FROM batch_status
