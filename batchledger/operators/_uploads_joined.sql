-- uses: upload_backfill, cloud_upload_details
SELECT coalesce(l.batch, a.batch) AS batch,
       l.path AS path_lts, l.raw_count AS raw_count_lts, l.jpg_count AS jpg_count_lts,
       l.developed_lts_loc, l.totalSizeGiB AS totalSizeGiB_lts, l.IsPreprocessed AS IsPreprocessed_lts,
       a.path AS path_az, a.raw_count AS raw_count_az, a.jpg_count AS jpg_count_az,
       a.totalSizeGiB AS totalSizeGiB_az, a.IsPreprocessed AS IsPreprocessed_az,
       coalesce(l.path IS NOT NULL AND l.raw_count = 0 AND l.jpg_count = 0, false) AS empty_lts
FROM upload_backfill l FULL OUTER JOIN cloud_upload_details a ON l.batch = a.batch
