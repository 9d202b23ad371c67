-- uses: dedupe_uploads, cloud_upload_details
WITH joined AS (
  SELECT d.*, a.raw_count AS az_raw, a.jpg_count AS az_jpg, a.totalSizeGiB AS az_size,
         a.batch IS NOT NULL AND (d.raw_count = 0 OR d.totalSizeGiB = 0) AS fill
  FROM dedupe_uploads d LEFT JOIN cloud_upload_details a USING (batch)
)
SELECT CASE WHEN fill THEN 'azure' ELSE path END AS path, batch,
       CASE WHEN fill THEN az_raw ELSE raw_count END AS raw_count,
       CASE WHEN fill THEN az_jpg ELSE jpg_count END AS jpg_count,
       developed_lts_loc,
       CASE WHEN fill THEN az_size ELSE totalSizeGiB END AS totalSizeGiB,
       IsPreprocessed
FROM joined
