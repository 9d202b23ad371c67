-- uses: cloud_upload_details, cloud_developed_details, cloud_cutout_details, lts_upload_details, lts_developed_details, lts_cutout_details
SELECT 'cloud_uploads' AS name, CAST(count(*) AS BIGINT) AS rows FROM cloud_upload_details
UNION ALL SELECT 'cloud_developed', CAST(count(*) AS BIGINT) FROM cloud_developed_details
UNION ALL SELECT 'cloud_cutouts', CAST(count(*) AS BIGINT) FROM cloud_cutout_details
UNION ALL SELECT 'lts_uploads', CAST(count(*) AS BIGINT) FROM lts_upload_details
UNION ALL SELECT 'lts_developed', CAST(count(*) AS BIGINT) FROM lts_developed_details
UNION ALL SELECT 'lts_cutouts', CAST(count(*) AS BIGINT) FROM lts_cutout_details
