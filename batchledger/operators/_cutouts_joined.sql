-- uses: lts_cutout_details, cloud_cutout_details, _cutout_duplicates
WITH l AS (SELECT * FROM lts_cutout_details WHERE batch NOT IN (SELECT batch FROM _cutout_duplicates)),
     a AS (SELECT * FROM cloud_cutout_details WHERE batch NOT IN (SELECT batch FROM _cutout_duplicates))
SELECT coalesce(l.batch, a.batch) AS batch,
       l.path AS path_lts, l.jpg_count AS jpg_count_lts, l.png_count AS png_count_lts,
       l.json_count AS json_count_lts, l.mask_count AS mask_count_lts,
       a.path AS path_az, a.jpg_count AS jpg_count_az, a.png_count AS png_count_az,
       a.json_count AS json_count_az, a.mask_count AS mask_count_az,
       l.jpg_size_gib AS jpg_size_gib_lts, l.png_size_gib AS png_size_gib_lts,
       l.json_size_gib AS json_size_gib_lts, l.mask_size_gib AS mask_size_gib_lts,
       a.jpg_size_gib AS jpg_size_gib_az, a.png_size_gib AS png_size_gib_az,
       a.json_size_gib AS json_size_gib_az, a.mask_size_gib AS mask_size_gib_az,
       coalesce(l.path IS NOT NULL AND l.jpg_count = 0 AND l.png_count = 0 AND l.json_count = 0
                AND l.mask_count = 0, false) AS empty_lts
FROM l FULL OUTER JOIN a ON l.batch = a.batch
