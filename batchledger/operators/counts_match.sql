-- uses: lts_developed_details, lts_cutout_details
SELECT 'developed' AS stage, path AS location, batch, HasMatching AS has_matching FROM lts_developed_details
UNION ALL
SELECT 'cutouts', path, batch, HasMatching FROM lts_cutout_details
