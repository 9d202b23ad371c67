-- uses: lts_cutout_details, cloud_cutout_details, _cutout_duplicates
SELECT 'lts' AS side, path, batch FROM lts_cutout_details WHERE batch NOT IN (SELECT batch FROM _cutout_duplicates)
UNION ALL
SELECT 'azure', path, batch FROM cloud_cutout_details WHERE batch NOT IN (SELECT batch FROM _cutout_duplicates)
