-- uses: _cutouts_joined
SELECT batch, path_lts, jpg_count_lts, png_count_lts, json_count_lts, mask_count_lts,
       path_az, jpg_count_az, png_count_az, json_count_az, mask_count_az
FROM _cutouts_joined WHERE NOT empty_lts
